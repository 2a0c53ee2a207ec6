-- uses: county_name_lookup, county_name_map
SELECT utility_id, county_text, n_entries, m.fips AS suggested_fips, levenshtein(l.name_key, m.name_key)::INT AS n_edits
FROM county_name_lookup l
LEFT JOIN county_name_map m ON l.state_fp = m.state_fp AND l.name_key <> '' AND levenshtein(l.name_key, m.name_key) <= 2
WHERE l.fips IS NULL
QUALIFY row_number() OVER (PARTITION BY utility_id, county_text ORDER BY n_edits, m.fips) = 1
