-- The row with which each advert entered the history.
SELECT *
FROM listing_history
QUALIFY row_number() OVER (PARTITION BY listing_id
                           ORDER BY process_dttm, title_desc_short, title_address, listing_price) = 1
