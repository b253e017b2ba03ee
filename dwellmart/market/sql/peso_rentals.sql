-- The peso rentals that have a price, an area and a zone.
SELECT *, price_amt / area_built AS per_m2, date_trunc('month', process_dt)::DATE AS month_start
FROM listing_history
WHERE sell_or_rent_ind = 'Alquiler' AND price_amt_units = 'ARS' AND price_amt > 0 AND area_built > 0
  AND address_zone IS NOT NULL
