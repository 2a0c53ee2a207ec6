-- The items of all tiles, with their raw JSON.
-- uses: latest_tiles
WITH lists AS (
    SELECT poll_id, quadkey, [found FOR found IN json_extract(body, [
               '$', '$.file_data', '$.file_data.clusters', '$.file_data.outages',
               '$.data', '$.data.clusters', '$.data.outages',
               '$.clusters', '$.clusters.clusters', '$.clusters.outages',
               '$.outages', '$.outages.clusters', '$.outages.outages'
           ]) IF json_type(found) = 'ARRAY'][1] -> '$[*]' AS items
    FROM latest_tiles
), described AS (
    SELECT *, if(json_type(item, '$.desc') = 'OBJECT', json_extract(item, '$.desc'), item) AS details,
           if(json_type(details, '$.cust_a') = 'OBJECT', '$.cust_a.val', '$.cust_a') AS usual_path,
           coalesce(json_extract_string(details, usual_path), details ->> 'cust_aff', details ->> 'numberOut',
                    details ->> 'customers', details ->> 'custOut') AS raw
    FROM (SELECT poll_id, quadkey, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM lists)
    WHERE json_type(item) = 'OBJECT'
)
SELECT *,
       coalesce((details -> 'cluster')::VARCHAR = 'true', false) OR 'n_out' IN json_keys(details) AS is_cluster,
       CASE WHEN regexp_full_match(raw, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(trunc(TRY_CAST(raw AS DOUBLE)) AS BIGINT) END AS customers_out,
       if('id' IN json_keys(item), item ->> 'id', '') AS raw_id
FROM described
