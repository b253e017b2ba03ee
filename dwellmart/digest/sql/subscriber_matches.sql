SELECT DISTINCT subscriber_id, listing_id, listing_url
FROM subscribers JOIN listing_history USING (address_zone)
WHERE process_dt = (SELECT max(process_dt) FROM listing_history)
  AND (min_baths IS NULL OR baths_qty >= min_baths)
  AND (min_dorms IS NULL OR dorms_qty >= min_dorms)
  AND (min_sup_m2 IS NULL OR area_built >= min_sup_m2)
  AND (max_price IS NULL OR price_units IS NULL OR (price_amt_units = price_units AND price_amt <= max_price))
  AND (elevator_ind OR list_contains(amenities, 'elevator') IS NOT TRUE)
  AND (pets_ind OR list_contains(amenities, 'pets') IS NOT TRUE)
  AND (gym_ind OR list_contains(amenities, 'gym') IS NOT TRUE)
  AND (rooftop_ind OR list_contains(amenities, 'rooftop') IS NOT TRUE)
  AND (pool_ind OR list_contains(amenities, 'pool') IS NOT TRUE)
  AND (grill_ind OR list_contains(amenities, 'grill') IS NOT TRUE)
  AND (solarium_ind OR list_contains(amenities, 'solarium') IS NOT TRUE)
