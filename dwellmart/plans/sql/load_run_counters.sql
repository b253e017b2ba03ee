-- uses: daily_listing_load
SELECT run_ts,
       (SELECT count(*) FROM search_card_links WHERE run_ts = run.run_ts) AS n_links,
       (SELECT count(*) FROM link_page_lookup WHERE run_ts = run.run_ts AND outcome = 'ok') AS n_fetched,
       (SELECT count(*) FROM typed_listing_records WHERE process_dttm = run_ts) AS n_scraped,
       (SELECT count(DISTINCT (title_desc_short, title_address, listing_price))
        FROM typed_listing_records WHERE process_dttm = run_ts) AS n_unique,
       (SELECT count(*) FROM daily_listing_load WHERE process_dttm = run_ts) AS n_new
FROM (SELECT DISTINCT run_ts FROM search_pages) run
