-- uses: run_prices
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY run_ts)
              - row_number() OVER (PARTITION BY listing_id, listing_price ORDER BY run_ts) AS island
    FROM run_prices
)
SELECT listing_id, (row_number() OVER versions)::INT AS version_no, listing_price,
       min(run_ts) AS valid_from, lead(min(run_ts)) OVER versions AS valid_to, count(*) AS n_runs
FROM islands
GROUP BY listing_id, listing_price, island
WINDOW versions AS (PARTITION BY listing_id ORDER BY min(run_ts))
