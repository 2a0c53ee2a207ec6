SELECT *, observed_at::DATE AS dt
FROM (
    SELECT * REPLACE (timezone('UTC', TRY_CAST(observed_at AS TIMESTAMPTZ)) AS observed_at)
    FROM outage_records
    WHERE regexp_full_match(observed_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
)
WHERE observed_at IS NOT NULL
