SELECT count(*) AS n_utilities, count(*) FILTER (platform_guess = 'kubra') AS n_kubra,
       n_utilities - n_kubra AS n_other, coalesce(sum(customers_k), 0) / 1000 AS customers_millions
FROM roster
