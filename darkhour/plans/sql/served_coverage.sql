-- uses: current_entries
WITH sizes AS (
    SELECT utility_id, if(customers_served > 0, customers_served, 0) AS served, coalesce(enabled, false) AS enabled
    FROM current_entries
)
SELECT utility_id, row_number() OVER biggest_first AS size_rank, served AS customers_served, enabled,
       sum(served) OVER biggest_first / nullif(sum(served) OVER (), 0) AS running_share,
       sum(served * enabled::INT) OVER biggest_first / nullif(sum(served) OVER (), 0) AS running_enabled_share
FROM sizes
WINDOW biggest_first AS (ORDER BY served DESC, utility_id)
