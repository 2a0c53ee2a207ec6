SELECT row_number() OVER (ORDER BY coalesce(priority_rank, 9999), entry_id) AS work_order,
       entry_id, priority_rank, utility_id, utility_name, enabled
FROM registry
QUALIFY work_order <= 20
