WITH requests AS (
    SELECT run_ts, 'search' AS kind, fetch_id, url, fetched_at, status FROM search_pages
    UNION
    SELECT run_ts, 'listing', fetch_id, url, fetched_at, status FROM listing_pages
), judged AS (
    SELECT *, status IS DISTINCT FROM 200 AS failed,
           count(*) FILTER (status = 200) OVER (PARTITION BY run_ts, kind, url) > 0 AS served,
           row_number() OVER (PARTITION BY run_ts, kind, url ORDER BY fetched_at, fetch_id) AS attempt
    FROM requests
)
SELECT run_ts, kind, count(*) AS n_requests,
       count(*) FILTER (failed) AS n_failed,
       count(*) FILTER (status IS NULL) AS n_unanswered,
       count(DISTINCT url) AS n_urls,
       count(DISTINCT url) FILTER (NOT served) AS n_lost,
       count(*) FILTER (served AND attempt = 1 AND failed) AS n_recovered
FROM judged
GROUP BY run_ts, kind
