-- uses: latest_pages
SELECT host, count(DISTINCT url) FILTER (platform = 'unknown') AS n_unknown_pages, count(DISTINCT url) AS n_pages,
       n_unknown_pages / n_pages AS unknown_share
FROM (SELECT url, platform, lower(regexp_extract(unnest(links), '://([^/?#:]*)', 1)) AS host FROM latest_pages)
WHERE host NOT IN ('', lower(regexp_extract(url, '://([^/?#:]*)', 1)))
GROUP BY host
HAVING n_unknown_pages >= 2
