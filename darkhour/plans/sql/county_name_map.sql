WITH keyed AS (
    SELECT *, regexp_replace(list_reduce(
               ['county', 'parish', 'borough', 'municipality', 'census area', 'city and borough', 'planning region'],
               lambda name, word: replace(name, word, ''),
               coalesce(array_to_string([
                   if(piece IN ('saint', 'ste'), 'st', piece)
                   FOR piece IN regexp_extract_all(lower(county_name), '[\pL\pN_]+|[^\pL\pN_]+')], ''), '')
           ), '[^a-z0-9]', '', 'g') AS name_key
    FROM counties
)
SELECT state_fp, name_key, max(fips) FILTER (place = 1) AS fips, count(*) AS n_counties,
       coalesce(string_agg(fips, ',' ORDER BY fips) FILTER (place > 1), '') AS shadowed_fips
FROM (
    SELECT *, row_number() OVER (PARTITION BY state_fp, name_key ORDER BY file_row DESC, fips DESC) AS place FROM keyed
)
GROUP BY ALL
