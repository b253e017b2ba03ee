-- uses: distinct_records
SELECT run_ts, search_id,
       (row_number() OVER (PARTITION BY run_ts, search_id ORDER BY page_no, pos, record_id))::INT AS place,
       record_id, listing_url, listing_price
FROM distinct_records
QUALIFY place <= 10
