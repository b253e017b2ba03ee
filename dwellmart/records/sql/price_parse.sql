-- uses: feature_readings
SELECT record_id,
       max(amount) FILTER (shown) AS price_amt,
       max(currency) FILTER (shown) AS price_amt_units,
       price_amt IS NOT NULL AS informs_price_ind
FROM (
    SELECT *, feature_key = 'Precio' AND listing_price IS DISTINCT FROM 'Consultar precio' AS shown
    FROM feature_readings
)
GROUP BY record_id
