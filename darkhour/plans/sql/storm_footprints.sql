-- uses: county_hour_labels, county_neighbours
WITH RECURSIVE flagged AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY time_block, fips) AS id FROM county_hour_labels WHERE outage_flag = 1
), links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM (SELECT *, unnest([-1, 1]) AS step FROM flagged) a
    JOIN flagged b ON a.fips = b.fips AND b.time_block = a.time_block + to_hours(step)
    UNION ALL
    SELECT a.id, b.id
    FROM flagged a
    JOIN county_neighbours USING (fips)
    JOIN flagged b ON b.fips = neighbour AND b.time_block = a.time_block
), reach(origin, id) AS (
    SELECT id, id FROM flagged WHERE id NOT IN (SELECT target FROM links WHERE source < target)
    UNION
    SELECT origin, target FROM reach JOIN links ON source = id WHERE target > origin
), members AS (
    SELECT *, sum(customers_out) OVER (PARTITION BY storm, time_block) AS hour_total
    FROM flagged JOIN (SELECT id, min(origin) AS storm FROM reach GROUP BY id) USING (id)
)
SELECT min(time_block) AS first_hour, arg_min(fips, id) AS first_fips, max(time_block) AS last_hour,
       count(DISTINCT fips) AS n_counties, count(*) AS n_county_hours, sum(customers_out)::BIGINT AS customer_hours,
       max(hour_total)::BIGINT AS peak_customers
FROM members
GROUP BY storm
