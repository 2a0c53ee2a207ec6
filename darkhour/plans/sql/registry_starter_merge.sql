-- uses: starter_registry_build
SELECT row_number() OVER (ORDER BY entry_id NULLS LAST, priority_rank) AS entry_order,
       origin, utility_id, utility_name, platform, customers_served, enabled, priority_rank
FROM (
    SELECT *, 'registry' AS origin FROM registry
    UNION ALL BY NAME
    SELECT *, 'starter' AS origin FROM starter_registry_build ANTI JOIN registry USING (utility_id)
    QUALIFY priority_rank = min(priority_rank) OVER (PARTITION BY utility_id)
)
