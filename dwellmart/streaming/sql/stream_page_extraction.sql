-- uses: listing_page_fields, listing_page_features
SELECT fetch_id, string_split(url, '--')[-1] AS listing_id,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'http_status'
            WHEN title_address || title_desc_short || description_title || page.listing_price IS NULL
                THEN 'missing_field'
            ELSE 'accepted' END AS outcome,
       if(outcome = 'accepted', page.listing_price, NULL) AS listing_price,
       if(outcome = 'accepted', coalesce(n_items, 0), NULL)::INT AS n_features
FROM (SELECT DISTINCT fetch_id, url, status FROM listing_pages)
LEFT JOIN listing_page_fields page USING (fetch_id)
LEFT JOIN (SELECT fetch_id, count(*) AS n_items FROM listing_page_features GROUP BY fetch_id) USING (fetch_id)
