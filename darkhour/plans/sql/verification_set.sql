-- uses: county_hour_labels, crosscheck_by_county
SELECT l.*, coverage_ratio
FROM county_hour_labels l JOIN crosscheck_by_county USING (fips)
WHERE well_covered
