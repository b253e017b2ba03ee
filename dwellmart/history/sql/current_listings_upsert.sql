-- uses: run_prices
WITH stored AS (
    SELECT listing_id, min(process_dttm) AS since, max(process_dttm) AS until,
           first([listing_url, listing_price]
                 ORDER BY process_dttm DESC, title_desc_short, title_address, listing_price) AS offer
    FROM listing_history
    GROUP BY listing_id
), scraped AS (
    SELECT listing_id, min(run_ts) AS since, max(run_ts) AS until,
           last([listing_url, listing_price] ORDER BY run_ts) AS offer
    FROM run_prices
    GROUP BY listing_id
)
SELECT listing_id,
       coalesce(scraped.offer, stored.offer)[1] AS listing_url,
       coalesce(scraped.offer, stored.offer)[2] AS listing_price,
       least(stored.since, scraped.since) AS first_seen,
       greatest(stored.until, scraped.until) AS last_seen,
       CASE WHEN stored.offer IS NULL THEN 'inserted'
            WHEN scraped.offer != stored.offer THEN 'updated'
            ELSE 'unchanged' END AS state
FROM stored FULL JOIN scraped USING (listing_id)
