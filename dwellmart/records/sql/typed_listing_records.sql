-- uses: distinct_records, feature_readings, price_parse, expenses_parse, count_fields_parse, area_parse, amenity_flags
WITH grades AS (
    SELECT record_id,
           max(feature_value) FILTER (feature_key = 'Estado') AS property_conditions,
           max(feature_value) FILTER (feature_key = 'Estado Edificio') AS building_conditions,
           max(feature_value) FILTER (feature_key = 'Tipo de operación') AS sell_or_rent_ind,
           max(feature_value) FILTER (feature_key = 'Tipo de Unidad') AS unit_type
    FROM feature_readings
    GROUP BY record_id
)
SELECT record_id, listing_id, run_ts::DATE AS process_dt, run_ts AS process_dttm, listing_url,
       r.title_desc_short[:150] AS title_desc_short, r.title_address[:150] AS title_address,
       address_detail, address_zone, sell_or_rent_ind, unit_type,
       listing_price, informs_price_ind, price_amt, price_amt_units, expenses_ind, expenses_amt, expenses_amt_units,
       room_qty, dorms_qty, baths_qty, parking_qty, area_built, area_built_units, area_not_built, area_not_built_units,
       property_age, property_conditions, building_conditions,
       elevator_ind, pets_ind, gym_ind, rooftop_ind, pool_ind, grill_ind, solarium_ind,
       description_title, r.description_content[:5000] AS description_content
FROM distinct_records r
JOIN grades USING (record_id)
JOIN price_parse USING (record_id)
JOIN expenses_parse USING (record_id)
JOIN count_fields_parse USING (record_id)
JOIN area_parse USING (record_id)
JOIN amenity_flags USING (record_id)
WHERE r.title_address || r.title_desc_short || description_title || listing_price IS NOT NULL
