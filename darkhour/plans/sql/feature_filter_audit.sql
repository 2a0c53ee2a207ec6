-- uses: parsed_features
WITH terms AS (
    SELECT row_filter, unnest(regexp_extract(
               term, '^(\w+) *(<>|<=|>=|=|<|>) *(-?\d+(?:\.\d+)?|''[^'']*'')$', ['name', 'operator', 'literal']))
    FROM (
        SELECT row_filter, unnest(regexp_split_to_array(row_filter, '(?i) +and +')) AS term
        FROM (SELECT DISTINCT row_filter FROM parsed_features)
    )
), compared AS (
    SELECT *, json_extract(feature, '$.attributes."' || nullif(name, '') || '"') AS value,
           CASE WHEN literal NOT LIKE '''%' THEN sign(TRY_CAST(value::VARCHAR AS DOUBLE) - TRY_CAST(literal AS DOUBLE))
                WHEN json_type(value) = 'VARCHAR'
                THEN ((value ->> '$') > literal[2:-2])::INT - ((value ->> '$') < literal[2:-2])::INT END AS side
    FROM parsed_features JOIN terms USING (row_filter)
    WHERE customers_out IS NOT NULL
), judged AS (
    SELECT utility_id, row_filter, customers_out, bool_and(name <> '') AS supported,
           row_filter = '1=1' OR bool_and(coalesce(
               CASE operator WHEN '=' THEN side = 0 WHEN '<>' THEN side <> 0 WHEN '<' THEN side < 0
                             WHEN '<=' THEN side <= 0 WHEN '>' THEN side > 0 ELSE side >= 0 END, false)) AS matches
    FROM compared
    GROUP BY poll_id, page_offset, feature_no, utility_id, row_filter, customers_out
)
SELECT utility_id, row_filter, supported, count(*) AS n_records,
       if(supported, count(*) FILTER (matches), NULL) AS n_matching,
       if(supported, sum(if(matches, customers_out, 0)), NULL)::BIGINT AS customers_matching
FROM judged
GROUP BY utility_id, row_filter, supported
