WITH RECURSIVE traits AS MATERIALIZED (
    SELECT DISTINCT utility_id, unnest([
        'owner ' || nullif(lower(regexp_replace(parent_company, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ''),
        'host ' || nullif(lower(regexp_extract(outage_map_url, '://([^/?#:]*)', 1)), '')
    ]) AS trait
    FROM roster
), bridges AS MATERIALIZED (
    SELECT DISTINCT one.trait AS source, other.trait AS target FROM traits one JOIN traits other USING (utility_id)
), reach(origin, trait) AS (
    SELECT min(utility_id), trait FROM traits GROUP BY trait
    UNION
    SELECT origin, target FROM reach JOIN bridges ON source = trait
), members AS (
    SELECT utility_id, coalesce(min(least_id), utility_id) AS group_id
    FROM traits LEFT JOIN (SELECT trait, min(origin) AS least_id FROM reach GROUP BY trait) USING (trait)
    GROUP BY utility_id
)
SELECT utility_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_utilities,
       (sum(coalesce(size, 0)) OVER (PARTITION BY group_id))::BIGINT AS group_customers_k
FROM members JOIN (SELECT utility_id, max(customers_k) AS size FROM roster GROUP BY utility_id) USING (utility_id)
