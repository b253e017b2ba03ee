SELECT process_dt, unit_type, count(*) AS n_rows, count(DISTINCT listing_id) AS n_listings, max(area_built) AS max_area
FROM listing_history
WHERE (SELECT max(process_dt) FROM listing_history) - process_dt < 30
GROUP BY process_dt, unit_type
