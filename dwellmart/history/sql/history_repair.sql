-- uses: first_listing_rows
SELECT listing_id, process_dttm, kept.title_desc_short[:150] AS title_desc_short,
       kept.title_address[:150] AS title_address, listing_price,
       (SELECT count(*) - 1 FROM listing_history WHERE listing_id = kept.listing_id) AS n_removed
FROM first_listing_rows kept
