-- uses: preference_match
SELECT (SELECT max(process_dt) FROM listing_history) AS process_dt, page_no, count(*) AS n_links,
       string_agg(format('<p><a href=''{0}''>{0}</a></p>', listing_url), chr(10)
                  ORDER BY listing_id, listing_url) AS links
FROM (SELECT *, (row_number() OVER (ORDER BY listing_id, listing_url) + 49) // 50 AS page_no FROM preference_match)
GROUP BY page_no
