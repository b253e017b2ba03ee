WITH crawls AS (
    SELECT run_ts, search_id, list(page_no) AS requested, list(page_no) FILTER (status = 200) AS served
    FROM search_pages
    GROUP BY run_ts, search_id
), planned AS (
    SELECT *, unnest(generate_series(1, least(coalesce(max_pages, 19), 19)))::INT AS page_no
    FROM crawls JOIN searches USING (search_id)
)
SELECT run_ts, search_id, page_no,
       'https://avisos.example' || search_path || page_no AS url,
       CASE WHEN list_contains(served, page_no) THEN 'ok'
            WHEN list_contains(requested, page_no) THEN 'failed'
            ELSE 'missing' END AS state
FROM planned
