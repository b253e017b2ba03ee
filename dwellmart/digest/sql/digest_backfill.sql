SELECT process_dt, count(*) AS n_new, count(*) FILTER (wanted) AS n_match,
       coalesce(string_agg(format('<p><a href=''{0}''>{0}</a></p>', listing_url), chr(10)
                           ORDER BY listing_id, listing_url)
                FILTER (wanted), '') AS links
FROM (
    SELECT DISTINCT process_dt, listing_id, title_address, title_desc_short, listing_price, expenses_amt, area_built,
           dorms_qty, baths_qty, listing_url, dorms_qty >= 2 AND baths_qty >= 2 AND area_built >= 100 AS wanted
    FROM listing_history
)
GROUP BY process_dt
