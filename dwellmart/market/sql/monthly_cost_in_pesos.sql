-- uses: first_listing_rows, usable_rates
SELECT listing_id, rate,
       price_amt * CASE price_amt_units WHEN 'ARS' THEN 1 WHEN 'USD' THEN rate WHEN 'UARSS' THEN rate END AS rent_ars,
       expenses_amt * CASE expenses_amt_units WHEN 'ARS' THEN 1 WHEN 'USD' THEN rate WHEN 'UARSS' THEN rate END
           AS expenses_ars,
       if(expenses_amt IS NULL, rent_ars, rent_ars + expenses_ars) AS total_ars
FROM first_listing_rows ASOF LEFT JOIN usable_rates ON process_dt >= rate_date
WHERE sell_or_rent_ind = 'Alquiler'
