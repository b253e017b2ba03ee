-- uses: distinct_records
SELECT record_id, run_ts, listing_url, count(*) OVER alike - 1 AS n_dropped
FROM distinct_records
WINDOW alike AS (PARTITION BY run_ts, title_desc_short[:150], title_address[:150], listing_price)
QUALIFY row_number() OVER (alike ORDER BY search_id, page_no, pos, record_id) = 1
