-- Each version is collected from scratch and compared with the one before.
-- uses: collect_pass, edited_registry
WITH first_tiles AS (FROM tile_payloads QUALIFY response_id = min(response_id) OVER (PARTITION BY poll_id, quadkey)),
first_pages AS (FROM feature_pages QUALIFY response_id = min(response_id) OVER (PARTITION BY poll_id, page_offset)),
first_run AS (WITH tile_payloads AS (FROM first_tiles), feature_pages AS (FROM first_pages) FROM (${collect_pass})),
edited_run AS (WITH registry AS (FROM edited_registry) FROM (${collect_pass})),
outage_records AS MATERIALIZED (
    SELECT * REPLACE (strftime(observed_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS observed_at)
    FROM (SELECT 1 AS run, * FROM first_run UNION ALL SELECT 2, * FROM collect_pass
          UNION ALL SELECT 3, * FROM edited_run)
), copies AS (
    SELECT run + age AS version_no, fips, time_block, collector_id, pass_at, utility_id, observed_at, customers_out,
           latitude, longitude, area_name, source_platform, raw_id,
           count(*) FILTER (age = 0) AS n_now, count(*) FILTER (age = 1) AS n_before
    FROM (${placed_rows}), (VALUES (0), (1)) ages(age)
    WHERE run + age <= 3
    GROUP BY ALL
), peaks AS (
    SELECT version_no, fips, time_block, utility_id,
           sum(greatest(n_now - n_before, 0)) AS gained, sum(greatest(n_before - n_now, 0)) AS lost,
           max(customers_out) FILTER (n_now > 0) AS peak, max(customers_out) FILTER (n_before > 0) AS earlier_peak
    FROM copies GROUP BY ALL
)
SELECT version_no, fips, time_block, sum(gained)::BIGINT AS n_added, sum(lost)::BIGINT AS n_retracted,
       sum(peak)::BIGINT AS customers_out, (sum(peak) >= 100)::INT AS outage_flag,
       sum(earlier_peak)::BIGINT AS previous_customers_out, (sum(earlier_peak) >= 100)::INT AS previous_flag
FROM peaks
GROUP BY ALL
HAVING n_added + n_retracted > 0
