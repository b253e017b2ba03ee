-- uses: first_listing_rows
SELECT listing_id, lag(listing_id) OVER alike AS previous_id,
       (process_dt - lag(process_dt) OVER alike)::INT AS days_between,
       listing_price != lag(listing_price) OVER alike AS repriced,
       CASE WHEN price_amt > 0 AND lag(price_amt) OVER alike > 0 AND price_amt_units = lag(price_amt_units) OVER alike
            THEN price_amt / lag(price_amt) OVER alike END AS price_ratio
FROM first_listing_rows
WHERE title_address != ''
WINDOW alike AS (PARTITION BY title_desc_short, title_address ORDER BY process_dttm, listing_id)
QUALIFY previous_id IS NOT NULL
