-- uses: collect_pass
WITH outage_records AS MATERIALIZED (
    SELECT * REPLACE (strftime(observed_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS observed_at) FROM collect_pass
)
SELECT * FROM (${county_hour_labels})
