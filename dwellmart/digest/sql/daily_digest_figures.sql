-- The daily digest without its body.
-- uses: latest_batch_report, preference_match
SELECT *, if(n_new > 0, 'links', 'empty') AS template
FROM (
    SELECT (SELECT max(process_dt) FROM listing_history) AS process_dt,
           (SELECT count(*) FROM latest_batch_report) AS n_new,
           count(*) AS n_match,
           coalesce(string_agg(format('<p><a href=''{0}''>{0}</a></p>', listing_url), chr(10)
                               ORDER BY listing_id, listing_url), '') AS links
    FROM preference_match
)
