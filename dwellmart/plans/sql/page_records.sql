-- What scraping gives for every link whose page was served, in the form of the scraped records.
-- uses: link_page_lookup, listing_page_fields, listing_page_features
SELECT row_number() OVER (ORDER BY run_ts, search_id, page_no, pos) AS record_id, *
FROM link_page_lookup
JOIN listing_page_fields USING (fetch_id)
LEFT JOIN (SELECT fetch_id, list(item ORDER BY pos) AS features FROM listing_page_features GROUP BY fetch_id)
    USING (fetch_id)
