-- uses: collect_pass, edited_registry
WITH old_run AS (SELECT utility_id, count(*) AS n, sum(customers_out) AS customers FROM collect_pass GROUP BY ALL),
new_run AS (
    WITH registry AS (SELECT * FROM edited_registry)
    SELECT utility_id, count(*) AS n, sum(customers_out) AS customers FROM (${collect_pass}) GROUP BY ALL
)
SELECT utility_id, utility_id IN (SELECT utility_id FROM registry_edits) AS edited,
       coalesce(old_run.n, 0) AS n_records_before, coalesce(old_run.customers, 0)::BIGINT AS customers_before,
       coalesce(new_run.n, 0) AS n_records, coalesce(new_run.customers, 0)::BIGINT AS customers_out
FROM (SELECT DISTINCT utility_id FROM polls) LEFT JOIN old_run USING (utility_id) LEFT JOIN new_run USING (utility_id)
