-- uses: link_page_lookup, listing_page_fields
SELECT run_ts, search_id, page_no, pos, listing_url,
       if(outcome = 'ok', 'missing_field', outcome) AS reason,
       CASE WHEN outcome != 'ok' THEN NULL
            WHEN title_address IS NULL THEN 'title_address'
            WHEN title_desc_short IS NULL THEN 'title_desc_short'
            WHEN description_title IS NULL THEN 'description_title'
            WHEN listing_price IS NULL THEN 'listing_price' END AS missing_column
FROM link_page_lookup LEFT JOIN listing_page_fields USING (fetch_id)
WHERE outcome != 'ok' OR missing_column IS NOT NULL
