-- uses: parsed_feed_entries, county_name_map
WITH spellings AS (
    SELECT utility_id, county_text, upper(regexp_replace(state_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS code,
           count(*) AS n_entries
    FROM parsed_feed_entries
    WHERE county_text IS NOT NULL
    GROUP BY ALL
), keyed AS (
    SELECT *,
           coalesce((SELECT min(state_fp) FROM counties WHERE state_postal = code),
                    if(regexp_full_match(code, '\d+'), repeat('0', 2 - length(code)) || code, NULL)) AS state_fp,
           regexp_replace(list_reduce(
               ['county', 'parish', 'borough', 'municipality', 'census area', 'city and borough', 'planning region'],
               lambda name, word: replace(name, word, ''),
               coalesce(array_to_string([
                   if(piece IN ('saint', 'ste'), 'st', piece)
                   FOR piece IN regexp_extract_all(lower(county_text), '[\pL\pN_]+|[^\pL\pN_]+')], ''), '')
           ), '[^a-z0-9]', '', 'g') AS name_key
    FROM spellings
)
SELECT utility_id, county_text, state_fp, name_key, fips, n_entries
FROM keyed LEFT JOIN county_name_map USING (state_fp, name_key)
