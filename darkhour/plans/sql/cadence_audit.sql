-- uses: listed_passes
SELECT collector_id, interval_minutes, min(pass_at) AS first_pass, max(pass_at) AS last_pass,
       date_diff('second', first_pass, last_pass) AS span_seconds, count(*) AS n_passes,
       span_seconds // (60 * interval_minutes) + 1 AS n_expected, n_passes / n_expected AS coverage,
       count(*) FILTER (pause > 90 * interval_minutes) AS n_gaps,
       sum(if(pause > 90 * interval_minutes, pause // (60 * interval_minutes) - 1, 0))::BIGINT AS n_missed
FROM (SELECT *, unnest([60, 15]) AS interval_minutes FROM listed_passes)
GROUP BY collector_id, interval_minutes
