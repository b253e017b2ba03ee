-- uses: distinct_records, typed_listing_records
WITH unique_adverts AS (
    SELECT typed.*
    FROM typed_listing_records typed
    JOIN (SELECT record_id, search_id, page_no, pos FROM distinct_records) USING (record_id)
    QUALIFY row_number() OVER (PARTITION BY process_dttm, title_desc_short, title_address, listing_price
                               ORDER BY search_id, page_no, pos, record_id) = 1
)
SELECT * EXCLUDE record_id
FROM unique_adverts ANTI JOIN listing_history USING (listing_id)
QUALIFY process_dttm = min(process_dttm) OVER (PARTITION BY listing_id)
