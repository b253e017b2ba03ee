-- uses: search_card_links, load_page_rejects
WITH links AS (
    SELECT link.*, reason, string_split(link.listing_url, '--')[-1] AS listing_id,
           starts_with(link.listing_url, 'https://avisos.example/') AS on_site
    FROM search_card_links link LEFT JOIN load_page_rejects USING (run_ts, search_id, page_no, pos)
)
SELECT listing_id, last(listing_url ORDER BY on_site, run_ts, search_id, page_no, pos) AS listing_url,
       if(bool_or(on_site), last(reason ORDER BY on_site, run_ts, search_id, page_no, pos), 'bad_address') AS reason,
       bool_or(on_site) AS retryable, min(run_ts) AS first_linked, max(run_ts) AS last_linked, count(*) AS n_links
FROM links ANTI JOIN listing_history USING (listing_id)
GROUP BY listing_id
HAVING count(links.reason) = count(*)
