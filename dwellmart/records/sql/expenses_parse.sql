-- uses: feature_readings
SELECT record_id,
       max(amount) FILTER (feature_key = 'Expensas') AS expenses_amt,
       max(currency) FILTER (feature_key = 'Expensas') AS expenses_amt_units,
       expenses_amt IS NOT NULL AS expenses_ind
FROM feature_readings
GROUP BY record_id
