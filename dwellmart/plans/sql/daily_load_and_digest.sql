-- uses: daily_listing_load
WITH runs AS (
    SELECT DISTINCT run_ts FROM search_pages
), stored AS (
    SELECT *, '-infinity'::TIMESTAMP AS stored_at FROM listing_history
    UNION ALL BY NAME
    SELECT *, process_dttm AS stored_at FROM daily_listing_load
), batches AS (
    SELECT DISTINCT run_ts, process_dt, listing_id, title_address, title_desc_short, listing_price, expenses_amt,
           area_built, dorms_qty, baths_qty, listing_url,
           dorms_qty >= 2 AND baths_qty >= 2 AND area_built >= 100 AS wanted
    FROM runs LEFT JOIN stored ON stored_at <= run_ts
    QUALIFY process_dt IS NOT DISTINCT FROM max(process_dt) OVER (PARTITION BY run_ts)
)
SELECT run_ts, (SELECT count(*) FROM daily_listing_load WHERE process_dttm = run_ts) AS n_appended,
       process_dt, count(listing_id) AS n_new, count(*) FILTER (wanted) AS n_match,
       coalesce(string_agg(format('<p><a href=''{0}''>{0}</a></p>', listing_url), chr(10)
                           ORDER BY listing_id, listing_url)
                FILTER (wanted), '') AS links
FROM batches
GROUP BY run_ts, process_dt
