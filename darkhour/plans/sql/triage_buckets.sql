-- uses: url_triage
SELECT if(url_alive, platform_guess, 'dead') AS bucket,
       row_number() OVER (PARTITION BY bucket ORDER BY work_order) AS bucket_order,
       priority_rank, utility_id, utility_name, states, url, note
FROM url_triage
