-- uses: distinct_records
WITH sightings AS (
    SELECT search_id, run_ts, listing_id, first(listing_price ORDER BY page_no, pos, record_id) AS price
    FROM distinct_records
    GROUP BY ALL
), steps AS (
    SELECT search_id, run_ts, lag(run_ts) OVER (PARTITION BY search_id ORDER BY run_ts) AS previous_run
    FROM (SELECT DISTINCT search_id, run_ts FROM sightings)
    QUALIFY previous_run IS NOT NULL
), later AS (
    SELECT search_id, run_ts, listing_id, price AS new_price, true AS in_later
    FROM steps JOIN sightings USING (search_id, run_ts)
), earlier AS (
    SELECT steps.search_id, steps.run_ts, listing_id, price AS old_price, true AS in_earlier
    FROM steps JOIN sightings ON sightings.search_id = steps.search_id AND sightings.run_ts = previous_run
)
SELECT search_id, run_ts, listing_id,
       CASE WHEN in_earlier IS NULL THEN 'appeared'
            WHEN in_later IS NULL THEN 'gone'
            WHEN old_price != new_price THEN 'repriced' END AS change_kind,
       old_price, new_price
FROM earlier FULL JOIN later USING (search_id, run_ts, listing_id)
WHERE change_kind IS NOT NULL
