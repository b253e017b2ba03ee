-- uses: first_listing_rows
SELECT address_zone, (row_number() OVER (PARTITION BY address_zone ORDER BY cost_per_m2, listing_id))::INT AS place,
       listing_id, cost_per_m2
FROM (
    SELECT *, if(expenses_amt > 0 AND expenses_amt_units = 'ARS', expenses_amt, 0) AS charges,
           (price_amt::HUGEINT + charges) / area_built AS cost_per_m2
    FROM first_listing_rows
    WHERE sell_or_rent_ind = 'Alquiler' AND price_amt_units = 'ARS' AND price_amt >= 10000 AND address_zone IS NOT NULL
      AND dorms_qty >= 2 AND baths_qty >= 2 AND area_built >= 100
)
QUALIFY place <= 5
