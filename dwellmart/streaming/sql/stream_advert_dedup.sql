SELECT r.title_desc_short[:150] AS title_desc_short, r.title_address[:150] AS title_address, listing_price,
       first(record_id ORDER BY r.run_ts, search_id, page_no, pos, record_id) AS record_id,
       min(r.run_ts) AS run_ts, max(r.run_ts) AS last_run_ts
FROM scraped_listings r
WHERE r.title_desc_short || r.title_address || listing_price IS NOT NULL
GROUP BY ALL
