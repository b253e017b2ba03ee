SELECT DISTINCT listing_id FROM listing_history
