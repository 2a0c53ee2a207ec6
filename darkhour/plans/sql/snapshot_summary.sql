SELECT collector_id, file_name, utility_id, count(*) AS n_records, sum(customers_out)::BIGINT AS customers_out
FROM outage_records
GROUP BY ALL
