WITH placed AS (
    SELECT DISTINCT fetch_id, status,
           time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM listing_pages
)
SELECT window_start, count(*) AS n_requests, count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
       count(*) FILTER (status = 429) AS n_throttled, n_requests >= 10 AND 5 * n_failed >= n_requests AS alarm
FROM placed
GROUP BY window_start
