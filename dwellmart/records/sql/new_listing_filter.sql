-- uses: distinct_records
SELECT record_id, run_ts, listing_id, listing_url FROM distinct_records ANTI JOIN listing_history USING (listing_id)
