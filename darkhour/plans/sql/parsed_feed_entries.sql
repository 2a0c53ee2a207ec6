-- The entries of all usable county feeds.
-- uses: judged_polls
WITH listed AS (
    SELECT *, json_extract(json_extract(body, list_path), '$[*]') AS entries
    FROM judged_polls
    WHERE platform = 'countyjson' AND outcome = 'ok'
), texts AS (
    SELECT poll_id, entry_no, utility_id, observed_at, state_code,
           json_extract_string(entry, '$."' || county_field || '"') AS county_text,
           [replace(json_extract_string(entry, '$."' || field || '"'), ',', '')
            FOR field IN [customers_field, served_field]] AS raws
    FROM (SELECT *, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry FROM listed)
    WHERE json_type(entry) = 'OBJECT'
)
SELECT *, [if(regexp_full_match(raw, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'),
              TRY_CAST(trunc(TRY_CAST(raw AS DOUBLE)) AS BIGINT), NULL) FOR raw IN raws] AS counts,
       counts[1] AS customers_out, counts[2] AS customers_served
FROM texts
