-- uses: listed_passes
SELECT collector_id, pass_at AS gap_start, next_at AS gap_end, pause AS gap_seconds, pause // 3600 - 1 AS n_missed
FROM listed_passes
WHERE pause > 5400
