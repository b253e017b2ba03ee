-- The record that gives an advert its price in a run.
-- uses: distinct_records
SELECT listing_id, run_ts, listing_url, listing_price
FROM distinct_records
WHERE listing_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id, run_ts ORDER BY search_id, page_no, pos, record_id) = 1
