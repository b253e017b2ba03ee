-- uses: first_listing_rows
WITH worded AS (
    SELECT listing_id, listing_url,
           regexp_extract_all(strip_accents(lower(concat_ws(' ', title_desc_short, description_title,
                                                            description_content))),
                              '[\pL\p{Nd}]+') AS words
    FROM first_listing_rows
)
SELECT listing_id, listing_url, len([word FOR word IN words IF word IN ('balcon', 'luminoso')]) AS n_hits
FROM worded
WHERE list_has_all(words, ['balcon', 'luminoso']) AND NOT list_contains(words, 'humedad')
