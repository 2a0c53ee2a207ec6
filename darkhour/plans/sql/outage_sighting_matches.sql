-- A step takes every open candidate that comes first for both its sightings, and closes all others of these.
-- uses: snapshot_load
WITH RECURSIVE standby_load AS (WITH outage_records AS (FROM standby_records) FROM (${snapshot_load})),
sightings AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY utility_id, observed_at, collector_id, latitude, longitude) AS place
    FROM (
        SELECT standby, utility_id, observed_at, collector_id, latitude, longitude, max(customers_out) AS customers_out,
               list(DISTINCT nullif(raw_id, '')) AS ids
        FROM (SELECT true AS standby, * FROM standby_load UNION ALL SELECT false, * FROM snapshot_load)
        WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
        GROUP BY ALL
    )
), candidates AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY distance, apart, a, b) AS turn
    FROM (
        SELECT s.place AS a, m.place AS b, abs(epoch_us(s.observed_at) - epoch_us(m.observed_at)) AS apart,
               round(sqrt((s.latitude - m.latitude) ** 2 + (s.longitude - m.longitude) ** 2), 9) AS distance
        FROM (SELECT *, floor(latitude * 500) + unnest([-1, 0, 1]) AS strip FROM sightings WHERE standby) s
        JOIN sightings m ON NOT m.standby AND m.utility_id = s.utility_id AND floor(m.latitude * 500) = strip
    )
    WHERE apart <= 900000000 AND distance <= 0.001
), steps AS (
    SELECT a, b, turn, distance, false AS taken FROM candidates
    UNION ALL
    SELECT a, b, turn, distance, turn = least(min(turn) OVER (PARTITION BY a), min(turn) OVER (PARTITION BY b))
    FROM (FROM steps QUALIFY NOT (bool_or(taken) OVER (PARTITION BY a) OR bool_or(taken) OVER (PARTITION BY b)))
)
SELECT s.utility_id, s.observed_at, s.collector_id, s.latitude, s.longitude, s.customers_out,
       m.observed_at AS main_observed_at, m.collector_id AS main_collector_id, m.customers_out AS main_customers_out,
       distance, list_has_any(s.ids, m.ids) AS same_id
FROM sightings s LEFT JOIN (FROM steps WHERE taken) ON a = s.place LEFT JOIN sightings m ON b = m.place
WHERE s.standby
