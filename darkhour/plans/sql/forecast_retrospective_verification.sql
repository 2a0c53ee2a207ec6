-- uses: standing_forecasts, reference_series_load
WITH cases AS (
    SELECT lead_hours, forecast_flag, coalesce(outage_flag, 0) AS outcome,
           if(probability BETWEEN 0 AND 1, probability, NULL) AS p
    FROM standing_forecasts
    JOIN (SELECT fips, min(time_block) AS first, max(time_block) AS last FROM reference_series_load GROUP BY fips)
        USING (fips)
    LEFT JOIN reference_series_load USING (fips, time_block)
    WHERE time_block BETWEEN first AND last
), ranked AS (
    SELECT *, (rank() OVER by_p + count(*) OVER by_p) / 2 AS mean_rank
    FROM cases
    WHERE p IS NOT NULL
    WINDOW by_p AS (PARTITION BY lead_hours ORDER BY p)
), rated AS (
    SELECT lead_hours, avg((p - outcome) ** 2) AS brier_score,
           1 - brier_score / avg((0.136 - outcome) ** 2) AS brier_skill,
           (sum(mean_rank * outcome) - sum(outcome) * (sum(outcome) + 1) / 2)
               / nullif(sum(outcome) * sum(1 - outcome), 0) AS roc_area
    FROM ranked
    GROUP BY lead_hours
)
SELECT lead_hours, count(*) AS n_cases, sum(outcome)::BIGINT AS n_outages,
       sum(least(forecast_flag, outcome)) / nullif(sum(greatest(forecast_flag, outcome)), 0) AS success_index,
       count(p) AS n_probabilities, brier_score, brier_skill, roc_area
FROM cases LEFT JOIN rated USING (lead_hours)
GROUP BY ALL
