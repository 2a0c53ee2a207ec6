WITH named AS (
    SELECT collector_id, file_name, timezone('UTC', landed_at) AS landed, n,
           CASE WHEN regexp_full_match(file_name, 'snapshot_\d{8}T\d{6}Z\.parquet')
                THEN try_strptime(file_name[10:24], '%Y%m%dT%H%M%S') END AS pass_at
    FROM snapshot_files
    FULL JOIN (SELECT collector_id, file_name, count(*) AS n FROM outage_records GROUP BY ALL)
        USING (collector_id, file_name)
)
SELECT collector_id, file_name, pass_at, coalesce(n, 0) AS n_records,
       CASE WHEN landed IS NULL THEN 'unlisted' WHEN pass_at IS NULL THEN 'ignored'
            WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS file_state,
       floor((epoch_us(landed) - epoch_us(pass_at)) / 1e6)::BIGINT AS delay_seconds
FROM named
