SELECT DISTINCT record_id,
       r.title_address[:150] AS title_address,
       r.title_desc_short[:150] AS title_desc_short,
       r.description_content[:5000] AS description_content,
       coalesce(length(r.title_address) > 150 OR length(r.title_desc_short) > 150
                OR length(r.description_content) > 5000, false) AS was_cut
FROM scraped_listings r
