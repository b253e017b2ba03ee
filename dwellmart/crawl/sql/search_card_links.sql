-- uses: result_page_links
SELECT run_ts, search_id, page_no, pos, listing_url
FROM (
    SELECT run_ts, search_id, page_no, min(fetch_id) AS fetch_id
    FROM search_pages
    WHERE status = 200 AND page_no BETWEEN 1 AND 19
    GROUP BY ALL
)
JOIN result_page_links USING (fetch_id)
