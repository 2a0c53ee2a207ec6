-- Each predicate of a filter is replaced by its truth: 0 false, 1 unknown, 2 true. The text is then shortened rule by
-- rule, and a filter that doesn't end as one digit is rejected. Values in brackets of their own are not stated here.
-- uses: parsed_features
WITH patterns AS (
    SELECT '(?:''(?:[^'']|'''')*''|[+-]?(?:\d+\.?\d*|\.\d+)|[a-z_]\w*)' AS v,
           replace('(?i)@\s*(?:(?:<>|<=|>=|=|<|>)\s*@|\bIS\s+(?:NOT\s+)?NULL|\b(?:NOT\s+)?'
                   || '(?:IN\s*\(\s*@(?:\s*,\s*@)*\s*\)|BETWEEN\b\s*@\s*AND\b\s*@|LIKE\b\s*@))', '@', v) AS p
), filters AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *, regexp_extract_all(filter_text, p) AS predicates
    FROM (
        SELECT *, unnest([false, true]) AS is_trial,
               unnest([row_filter, 'NOT (STATUS IN (''Planned'',''Restored'') OR CREWS < 1) '
                                   || 'OR CAUSE LIKE ''w%'' AND CREWS IS NULL']) AS filter_text
        FROM parsed_features, patterns WHERE customers_out IS NOT NULL
    )
), tokens AS (
    SELECT id, place, feature, upper(regexp_replace(predicate, '''[^'']*''', ' ', 'g')) AS bare,
           unnest(tokens) AS token, generate_subscripts(tokens, 1) AS turn
    FROM (
        SELECT *, regexp_extract_all(predicate, '(?i)' || v) AS tokens
        FROM (SELECT *, unnest(predicates) AS predicate, generate_subscripts(predicates, 1) AS place FROM filters)
    )
), operands AS (
    SELECT *, if(regexp_full_match(token, '[A-Za-z_]\w*'), feature -> '$.attributes' -> ('/' || token), NULL) AS given,
           CASE WHEN token LIKE '''%' THEN replace(token[2:-2], '''''', '''')
                WHEN json_type(given) = 'VARCHAR' THEN given ->> '$' END AS t,
           TRY_CAST(if(regexp_matches(token, '^[-+.\d]'), token, given::VARCHAR) AS DOUBLE) AS n
    FROM tokens WHERE upper(token) NOT IN ('NOT', 'IN', 'BETWEEN', 'AND', 'LIKE', 'IS', 'NULL')
), compared AS (
    SELECT id, place, bare, o, regexp_extract(bare, '[<>=]+') AS op,
           [CASE WHEN o[1].n < x.n OR o[1].t < x.t THEN '<' WHEN o[1].n = x.n OR o[1].t = x.t THEN '='
                 WHEN o[1].n > x.n OR o[1].t > x.t THEN '>' END FOR x IN o[2:]] AS r
    FROM (SELECT id, place, bare, list({n: n, t: t, given: given} ORDER BY turn) AS o FROM operands GROUP BY ALL)
), truths AS (
    SELECT id, list(coalesce(2 * (holds <> regexp_matches(bare, '\bNOT\b'))::INT, 1) ORDER BY place) AS digits
    FROM (
        SELECT *, CASE WHEN op <> '' THEN contains(op, r[1])
                       WHEN regexp_matches(bare, '\bIS\b') THEN coalesce(json_type(o[1].given), 'NULL') = 'NULL'
                       WHEN regexp_matches(bare, '\bLIKE\b') THEN o[1].t LIKE o[2].t
                       WHEN regexp_matches(bare, '\bBETWEEN\b') THEN r[1] <> '<' AND r[2] <> '>'
                       WHEN list_contains(r, '=') THEN true WHEN list_count(r) = len(r) THEN false END AS holds
        FROM compared
    )
    GROUP BY id
), reduced AS (
    SELECT *, list_reduce(
        list_resize([array_to_string([concat(regexp_replace(upper(gap), '\s', '', 'g'), digits[i])
                                      FOR gap, i IN regexp_split_to_array(filter_text, p)], '')], len(filter_text) + 1),
        lambda s, _: CASE
            WHEN regexp_matches(s, '\(\d\)') THEN regexp_replace(s, '\((\d)\)', '\1')
            WHEN regexp_matches(s, 'NOT\d') THEN replace(replace(replace(s, 'NOT0', '2'), 'NOT1', '1'), 'NOT2', '0')
            WHEN regexp_matches(s, '\dAND\d')
                THEN regexp_replace(s, '(0)AND\d|\dAND(0)|(1)AND\d|\dAND(\d)', '\1\2\3\4')
            ELSE regexp_replace(s, '(^|\(|OR)(?:(2)OR\d|\dOR(2)|(1)OR\d|\dOR(\d))($|\)|OR)', '\1\2\3\4\5\6') END
    ) AS digit
    FROM filters LEFT JOIN truths USING (id)
)
SELECT poll_id, page_offset, feature_no, utility_id, customers_out,
       max(said) FILTER (NOT is_trial) AS verdict, max(said) FILTER (is_trial) AS trial_verdict
FROM (
    SELECT *, CASE digit WHEN '0' THEN 'false' WHEN '1' THEN 'unknown' WHEN '2' THEN 'true' ELSE 'rejected' END AS said
    FROM reduced
)
GROUP BY ALL
