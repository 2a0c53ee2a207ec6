-- uses: standing_forecasts, reference_series_load
WITH bins AS MATERIALIZED (
    SELECT (lead_hours + 11) // 12 * 12 AS max_lead_hours, least(floor(probability * 10), 9)::INT AS probability_bin,
           count(*) AS n_cases, count(*) FILTER (outage_flag = 1) AS n_outages, avg(probability) AS mean_probability
    FROM standing_forecasts
    JOIN (SELECT fips, min(time_block) AS first, max(time_block) AS last FROM reference_series_load GROUP BY fips)
        USING (fips)
    LEFT JOIN reference_series_load USING (fips, time_block)
    WHERE time_block BETWEEN first AND last AND probability BETWEEN 0 AND 1
    GROUP BY ALL
), pools AS (
    SELECT max_lead_hours, low.probability_bin AS low_bin, high.probability_bin AS high_bin,
           sum(member.n_outages) / sum(member.n_cases) AS rate
    FROM bins low JOIN bins high USING (max_lead_hours) JOIN bins member USING (max_lead_hours)
    WHERE member.probability_bin BETWEEN low.probability_bin AND high.probability_bin
    GROUP BY ALL
), least_rates AS (
    SELECT max_lead_hours, probability_bin, low_bin, min(rate) AS rate
    FROM bins JOIN pools USING (max_lead_hours)
    WHERE probability_bin BETWEEN low_bin AND high_bin
    GROUP BY ALL
)
SELECT bins.*, n_outages / n_cases AS observed_rate, max(rate) AS calibrated_probability
FROM bins JOIN least_rates USING (max_lead_hours, probability_bin)
GROUP BY ALL
