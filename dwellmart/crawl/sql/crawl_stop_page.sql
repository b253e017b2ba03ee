-- uses: distinct_records
WITH marked AS (
    SELECT run_ts, search_id, page_no, listing_id,
           listing_id IN (SELECT listing_id FROM listing_history)
               OR run_ts > min(run_ts) OVER (PARTITION BY listing_id) AS known,
           min(page_no) OVER (PARTITION BY run_ts, search_id, listing_id) AS first_page
    FROM distinct_records
), stopped AS (
    SELECT *, min(page_no) FILTER (known) OVER (PARTITION BY run_ts, search_id) AS stop_page FROM marked
)
SELECT run_ts, search_id, count(DISTINCT page_no) AS n_pages, stop_page,
       count(DISTINCT page_no) FILTER (page_no > stop_page) AS n_pages_saved,
       count(DISTINCT listing_id) FILTER (NOT known AND first_page > stop_page) AS n_missed
FROM stopped
GROUP BY run_ts, search_id, stop_page
