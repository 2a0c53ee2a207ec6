-- The placed records with all their columns and their hour.
-- uses: snapshot_load, untagged_records, point_counties
SELECT *, date_trunc('hour', observed_at) AS time_block
FROM (
    SELECT *, repeat('0', 10 - length(area_name)) || area_name[6:] AS fips, 'tag' AS placed_by
    FROM snapshot_load
    WHERE starts_with(area_name, 'FIPS:')
    UNION ALL BY NAME
    SELECT * EXCLUDE (has_point), 'point' AS placed_by
    FROM untagged_records
    JOIN point_counties USING (longitude, latitude)
)
