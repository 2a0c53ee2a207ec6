-- uses: stamped_files
SELECT collector_id, stamp AS last_pass, greatest(stamp + INTERVAL 90 MINUTE, landed_at) AS raised_at,
       min(landed_at) OVER successors AS closed_at,
       CASE WHEN closed_at IS NULL THEN 'open'
            WHEN min(stamp) OVER successors <= stamp + INTERVAL 90 MINUTE THEN 'withdrawn'
            ELSE 'resumed' END AS alert_state
FROM stamped_files
WINDOW successors AS (PARTITION BY collector_id ORDER BY stamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY stamp + INTERVAL 90 MINUTE < max(landed_at) OVER () AND coalesce(closed_at > raised_at, true)
