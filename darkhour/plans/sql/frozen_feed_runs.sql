-- uses: snapshot_load
WITH visits AS (
    SELECT collector_id, utility_id, observed_at,
           list_sort(list({'id': raw_id, 'n': customers_out, 'y': latitude, 'x': longitude, 'a': area_name})) AS picture
    FROM snapshot_load
    GROUP BY ALL
), compared AS (
    SELECT *, picture IS DISTINCT FROM lag(picture)
                  OVER (PARTITION BY collector_id, utility_id ORDER BY observed_at) AS changed
    FROM visits
)
SELECT collector_id, utility_id, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS n_visits,
       max(len(picture)) AS n_records
FROM (
    SELECT *, count_if(changed) OVER (PARTITION BY collector_id, utility_id ORDER BY observed_at) AS run FROM compared
)
GROUP BY collector_id, utility_id, run
HAVING n_visits >= 4 AND n_records >= 3 AND last_at >= first_at + INTERVAL 2 HOUR
