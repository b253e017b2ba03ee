-- uses: listing_page_fields
WITH pages AS (
    SELECT * FROM (SELECT DISTINCT run_ts, fetch_id FROM listing_pages) JOIN listing_page_fields USING (fetch_id)
), counted AS (
    SELECT run_ts, field, count(*) AS n_pages, count(text) AS n_found, count(*) FILTER (text = '') AS n_empty,
           n_found / n_pages AS found_share
    FROM pages UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (run_ts, fetch_id))))
    GROUP BY run_ts, field
)
SELECT *, lag(found_share) OVER (PARTITION BY field ORDER BY run_ts) AS previous_share FROM counted
