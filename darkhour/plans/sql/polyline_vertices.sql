-- uses: parsed_items
WITH geometries AS (
    SELECT poll_id, quadkey, item_no, geom_key, json_extract(item, '$.geom.' || geom_key) AS found,
           if(json_type(found) = 'ARRAY', json_extract(found, '$[*]'), [found]) AS listed
    FROM (SELECT *, unnest(['p', 'a']) AS geom_key FROM parsed_items)
), lines AS MATERIALIZED (
    SELECT poll_id, quadkey, item_no, geom_key, line_no, element ->> '$' AS line
    FROM (SELECT *, generate_subscripts(listed, 1)::INT AS line_no, unnest(listed) AS element FROM geometries)
    WHERE json_type(element) = 'VARCHAR'
), symbols AS (
    SELECT line, place, unicode(line[place]) - 63 AS code,
           count(*) FILTER (code < 32)
               OVER (PARTITION BY line ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS number_no
    FROM (SELECT line, unnest(generate_series(1, length(line))) AS place FROM (SELECT DISTINCT line FROM lines))
), numbers AS (
    SELECT line, number_no, sum((code & 31) * 32 ^ digit_no) AS n,
           count(*) <= 12 AND min(code) BETWEEN 0 AND 31 AND max(code) <= 63 AS is_whole
    FROM (SELECT *, place - min(place) OVER (PARTITION BY line, number_no) AS digit_no FROM symbols)
    GROUP BY line, number_no
), decoded AS (
    SELECT line, number_no,
           sum(if(n % 2 = 0, n / 2, -(n + 1) / 2))
               OVER (PARTITION BY line, number_no % 2 ORDER BY number_no) / 1e5 AS value
    FROM numbers
    QUALIFY bool_and(is_whole) OVER (PARTITION BY line) AND count(*) OVER (PARTITION BY line) % 2 = 0
)
SELECT poll_id, quadkey, item_no, geom_key, line_no, (number_no // 2 + 1)::INT AS vertex_no,
       arg_min(value, number_no) AS latitude, arg_max(value, number_no) AS longitude
FROM lines JOIN decoded USING (line)
GROUP BY ALL
