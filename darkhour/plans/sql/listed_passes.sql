-- Every listed pass with the seconds until the collector's next one.
-- uses: pass_listing
SELECT collector_id, pass_at, lead(pass_at) OVER (PARTITION BY collector_id ORDER BY pass_at) AS next_at,
       date_diff('second', pass_at, next_at) AS pause
FROM pass_listing
WHERE file_state IN ('empty', 'ok')
