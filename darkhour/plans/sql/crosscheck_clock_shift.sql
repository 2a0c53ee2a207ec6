-- uses: county_hour_labels, reference_series_load
WITH matches AS (
    SELECT l.fips, shift, count(*) AS n_flagged, count(r.fips) AS n
    FROM (SELECT *, unnest(range(-12, 13)) AS shift FROM county_hour_labels WHERE outage_flag = 1) l
    LEFT JOIN reference_series_load r
        ON r.fips = l.fips AND r.time_block = l.time_block + to_hours(shift) AND r.outage_flag = 1
    GROUP BY ALL
)
SELECT fips, n_flagged, first(shift ORDER BY n DESC, abs(shift), shift)::INT AS best_shift_hours,
       max(n) AS n_matches_best, max(n) FILTER (shift = 0) AS n_matches_unshifted
FROM matches
WHERE fips IN (SELECT fips FROM reference_series_load WHERE outage_flag = 1)
GROUP BY ALL
