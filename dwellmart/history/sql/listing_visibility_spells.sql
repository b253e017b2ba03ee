-- uses: distinct_records
WITH days AS (
    SELECT listing_id, run_ts::DATE AS seen, min(page_no) AS page_no FROM distinct_records GROUP BY ALL
), starts AS (
    SELECT listing_id, seen AS first_day
    FROM days
    QUALIFY coalesce(seen - lag(seen) OVER (PARTITION BY listing_id ORDER BY seen) > 2, true)
)
SELECT days.listing_id, first_day, max(seen) AS last_day, count(*) AS n_days_seen, min(page_no) AS best_page,
       (SELECT max(seen) FROM days) - last_day < 2 AS is_open
FROM days ASOF JOIN starts ON days.listing_id = starts.listing_id AND seen >= first_day
GROUP BY days.listing_id, first_day
