SELECT DISTINCT listing_id, title_address, title_desc_short, listing_price, expenses_amt, area_built, dorms_qty,
       baths_qty, listing_url
FROM listing_history
WHERE process_dt = (SELECT max(process_dt) FROM listing_history)
