-- The listed files that are passes, with their stamps.
SELECT collector_id, file_name, timezone('UTC', landed_at) AS landed_at,
       try_strptime(file_name, 'snapshot_%Y%m%dT%H%M%SZ.parquet') AS stamp
FROM snapshot_files
WHERE strftime(stamp, 'snapshot_%Y%m%dT%H%M%SZ.parquet') = file_name
