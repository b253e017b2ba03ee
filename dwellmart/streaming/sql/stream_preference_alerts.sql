-- uses: typed_listing_records
SELECT DISTINCT subscriber_id, listing_id
FROM typed_listing_records JOIN subscribers USING (address_zone)
WHERE listing_id NOT IN (SELECT listing_id FROM listing_history)
  AND (min_baths IS NULL OR baths_qty >= min_baths)
  AND (min_dorms IS NULL OR dorms_qty >= min_dorms)
  AND (min_sup_m2 IS NULL OR area_built >= min_sup_m2)
