-- uses: advert_page_texts
SELECT fetch_id, (item_no - 1)::INT AS pos, text AS item FROM advert_page_texts WHERE field = 'features'
