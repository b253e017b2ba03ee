-- The personal digests without their bodies.
-- uses: subscriber_matches
WITH latest AS (
    SELECT * FROM listing_history WHERE process_dt = (SELECT max(process_dt) FROM listing_history)
), counted AS (
    SELECT subscriber_id, (SELECT max(process_dt) FROM latest) AS process_dt,
           (SELECT count(DISTINCT (listing_id, listing_url)) FROM latest WHERE address_zone = s.address_zone) AS n_new,
           count(listing_id) AS n_match,
           coalesce(string_agg(format('<p><a href=''{0}''>{0}</a></p>', listing_url), chr(10)
                               ORDER BY listing_id, listing_url), '') AS links
    FROM subscribers s LEFT JOIN subscriber_matches USING (subscriber_id)
    WHERE email IS NOT NULL
    GROUP BY subscriber_id, address_zone
)
SELECT *, if(n_new > 0, 'links', 'empty') AS template FROM counted
