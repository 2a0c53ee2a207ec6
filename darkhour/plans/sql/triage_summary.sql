-- uses: url_triage
SELECT url_alive, platform_guess,
       (row_number() OVER (ORDER BY url_alive DESC, count(*) DESC, platform_guess))::INT AS line_no,
       count(*) AS n_entries, sum(customers_k)::BIGINT AS customers_k,
       (sum(count(*)) OVER (PARTITION BY url_alive))::BIGINT AS n_same_status
FROM url_triage
GROUP BY url_alive, platform_guess
