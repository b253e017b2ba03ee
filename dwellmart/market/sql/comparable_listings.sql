-- uses: first_listing_rows
WITH rentals AS (
    SELECT * FROM first_listing_rows
    WHERE sell_or_rent_ind = 'Alquiler' AND price_amt_units = 'ARS' AND price_amt > 0 AND area_built > 0
)
SELECT own.listing_id,
       (row_number() OVER (PARTITION BY own.listing_id
                           ORDER BY abs(own.area_built - other.area_built), other.process_dt DESC,
                                    other.listing_id))::INT AS place,
       other.listing_id AS comparable_id, abs(own.area_built - other.area_built) AS area_gap,
       own.price_amt / other.price_amt AS price_ratio
FROM rentals own JOIN rentals other USING (address_zone, dorms_qty)
WHERE own.process_dt = (SELECT max(process_dt) FROM listing_history) AND other.process_dt < own.process_dt
QUALIFY place <= 5
