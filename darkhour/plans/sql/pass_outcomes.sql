-- uses: judged_polls, collect_pass
SELECT collector_id, pass_at, count(*) FILTER (outcome = 'ok') AS n_ok,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'skipped') AS n_skipped, coalesce(max(n), 0) AS n_records,
       coalesce(max(customers), 0)::BIGINT AS customers_out
FROM judged_polls
LEFT JOIN (SELECT collector_id, pass_at, count(*) AS n, sum(customers_out) AS customers FROM collect_pass GROUP BY ALL)
    USING (collector_id, pass_at)
GROUP BY ALL
