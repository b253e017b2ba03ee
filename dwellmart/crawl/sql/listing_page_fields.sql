-- uses: advert_page_texts
SELECT fetch_id,
       max(text) FILTER (field = 'title_address' AND item_no = 1) AS title_address,
       max(text) FILTER (field = 'title_desc_short' AND item_no = 1) AS title_desc_short,
       max(text) FILTER (field = 'description_title' AND item_no = 1) AS description_title,
       max(text) FILTER (field = 'listing_price' AND item_no = 1) AS listing_price,
       max(text) FILTER (field = 'description_content' AND item_no = 1) AS description_content,
       max(text) FILTER (field = 'location' AND item_no = 1) AS address_detail,
       max(text) FILTER (field = 'location' AND item_no = 2) AS address_zone
FROM (SELECT DISTINCT fetch_id FROM listing_pages WHERE status = 200)
LEFT JOIN advert_page_texts USING (fetch_id)
GROUP BY fetch_id
