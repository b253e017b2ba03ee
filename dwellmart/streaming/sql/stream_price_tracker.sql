-- uses: distinct_records, price_parse
SELECT listing_id, price_amt_units,
       first(price_amt ORDER BY run_ts, record_id) AS first_amt, last(price_amt ORDER BY run_ts, record_id) AS last_amt,
       min(price_amt) AS min_amt, max(price_amt) AS max_amt, max(run_ts) AS last_run_ts,
       last_amt < first_amt AS is_reduced
FROM distinct_records JOIN price_parse USING (record_id)
WHERE price_amt IS NOT NULL
GROUP BY listing_id, price_amt_units
