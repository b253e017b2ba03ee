-- uses: page_records AS scraped_listings, typed_listing_records
WITH unique_adverts AS (
    SELECT typed.* REPLACE (r.title_desc_short AS title_desc_short, r.title_address AS title_address)
    FROM typed_listing_records typed JOIN scraped_listings r USING (record_id)
    QUALIFY row_number() OVER (PARTITION BY run_ts, r.title_desc_short, r.title_address, r.listing_price
                               ORDER BY search_id, page_no, pos) = 1
)
SELECT * EXCLUDE record_id
FROM unique_adverts ANTI JOIN listing_history USING (listing_id)
QUALIFY process_dttm = min(process_dttm) OVER (PARTITION BY listing_id)
