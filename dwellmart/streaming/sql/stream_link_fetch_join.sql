-- uses: result_page_links
WITH linked AS (
    SELECT run_ts, listing_url, min(fetched_at) AS linked_at
    FROM search_pages JOIN result_page_links USING (fetch_id)
    GROUP BY ALL
), fetched AS (
    SELECT run_ts, url AS listing_url, min(fetched_at) AS fetched_at FROM listing_pages WHERE status = 200 GROUP BY ALL
)
SELECT run_ts, listing_url, linked_at, fetched_at,
       CASE WHEN linked_at IS NULL THEN 'orphan' WHEN fetched_at IS NULL THEN 'waiting' ELSE 'matched' END AS state,
       epoch_us(fetched_at) - epoch_us(linked_at) AS delay_us
FROM linked FULL JOIN fetched USING (run_ts, listing_url)
