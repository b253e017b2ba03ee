-- uses: distinct_records
SELECT run_ts, listing_id, if(count(process_dt) > 0, 'both', 'left_only') AS membership,
       min(process_dt) AS first_loaded, count(DISTINCT record_id) AS n_records
FROM distinct_records LEFT JOIN listing_history USING (listing_id)
GROUP BY run_ts, listing_id
