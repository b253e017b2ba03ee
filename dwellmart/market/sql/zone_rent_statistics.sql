SELECT address_zone, price_amt_units, count(*) AS n_rows,
       quantile_cont(price_amt, 0.25) AS p25_rent,
       quantile_cont(price_amt, 0.5) AS median_rent,
       quantile_cont(price_amt, 0.75) AS p75_rent,
       median(price_amt / area_built) FILTER (area_built > 0) AS median_per_m2
FROM listing_history
WHERE sell_or_rent_ind = 'Alquiler' AND price_amt > 0 AND address_zone IS NOT NULL AND price_amt_units IS NOT NULL
GROUP BY address_zone, price_amt_units
