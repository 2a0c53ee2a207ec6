-- uses: snapshot_load
SELECT *, coalesce(NOT isnan(latitude) AND NOT isnan(longitude), false) AS has_point
FROM snapshot_load
WHERE NOT coalesce(starts_with(area_name, 'FIPS:'), false)
