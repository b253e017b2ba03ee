-- uses: search_card_links
SELECT link.run_ts, search_id, page_no, pos, listing_url,
       CASE WHEN bool_or(status = 200) THEN 'ok'
            WHEN count(page.fetch_id) > 0 THEN 'http_status'
            ELSE 'not_fetched' END AS outcome,
       min(page.fetch_id) FILTER (status = 200) AS fetch_id,
       count(DISTINCT page.fetch_id) AS n_requests
FROM search_card_links link
LEFT JOIN listing_pages page ON page.run_ts = link.run_ts AND page.url = link.listing_url
GROUP BY ALL
