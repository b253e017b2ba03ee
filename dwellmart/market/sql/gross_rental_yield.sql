-- uses: usable_rates
WITH offers AS (
    SELECT address_zone, sell_or_rent_ind AS deal,
           price_amt / CASE price_amt_units WHEN 'ARS' THEN rate WHEN 'USD' THEN 1 WHEN 'UARSS' THEN 1 END
               / area_built AS per_m2
    FROM listing_history ASOF LEFT JOIN usable_rates ON process_dt >= rate_date
    WHERE price_amt > 0 AND area_built > 0 AND address_zone IS NOT NULL
)
SELECT address_zone,
       count(per_m2) FILTER (deal = 'Alquiler') AS n_rentals, count(per_m2) FILTER (deal = 'Venta') AS n_sales,
       median(per_m2) FILTER (deal = 'Alquiler') AS rent_per_m2, median(per_m2) FILTER (deal = 'Venta') AS sale_per_m2,
       12 * rent_per_m2 / sale_per_m2 AS gross_yield
FROM offers
GROUP BY address_zone
HAVING n_rentals > 0 AND n_sales > 0
