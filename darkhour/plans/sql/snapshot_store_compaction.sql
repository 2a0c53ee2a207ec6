-- uses: judged_polls, collect_pass
SELECT dt, n_passes, n_ok, n_failed, n_skipped, coalesce(n_records, 0) AS n_records,
       coalesce(n_utilities, 0) AS n_utilities, coalesce(customers, 0)::BIGINT AS customers_out
FROM (
    SELECT observed_at::DATE AS dt, count(DISTINCT (collector_id, pass_at)) AS n_passes,
           count(*) FILTER (outcome = 'ok') AS n_ok, count(*) FILTER (outcome = 'failed') AS n_failed,
           count(*) FILTER (outcome = 'skipped') AS n_skipped
    FROM judged_polls GROUP BY ALL
) LEFT JOIN (
    SELECT observed_at::DATE AS dt, count(*) AS n_records, count(DISTINCT utility_id) AS n_utilities,
           sum(customers_out) AS customers
    FROM collect_pass GROUP BY ALL
) USING (dt)
