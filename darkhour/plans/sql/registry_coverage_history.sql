-- uses: stream_registry_history
SELECT dt, count(*) FILTER (enabled) AS n_enabled,
       sum(if(enabled AND customers_served > 0, customers_served, 0))::BIGINT AS customers_enabled,
       sum(if(customers_served > 0, customers_served, 0))::BIGINT AS customers_registered,
       customers_enabled / nullif(customers_registered, 0) AS enabled_share
FROM (SELECT DISTINCT valid_from::DATE AS dt FROM stream_registry_history)
JOIN stream_registry_history
    ON coalesce(valid_from::DATE, DATE '-infinity') <= dt AND dt < coalesce(valid_to::DATE, DATE 'infinity')
GROUP BY dt
