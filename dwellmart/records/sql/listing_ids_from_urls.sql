-- uses: distinct_records
SELECT listing_url, listing_id, count(*) AS n_records FROM distinct_records GROUP BY ALL
