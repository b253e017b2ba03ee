-- uses: distinct_records, feature_readings
SELECT record_id, column_name, 'missing' AS reason, raw_value
FROM distinct_records
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (title_address, title_desc_short, description_title, listing_price))
WHERE raw_value IS NULL
UNION ALL
SELECT record_id, column_name, 'unreadable', feature_value
FROM feature_readings
JOIN (VALUES ('Cant. Ambientes', 'room_qty'), ('Cant. Dormitorios', 'dorms_qty'), ('Cant. Baños', 'baths_qty'),
             ('Cant. Cocheras', 'parking_qty'), ('Antiguedad', 'property_age'),
             ('Sup. Cubierta', 'area_built'), ('Sup. Descubierta', 'area_not_built')) AS _(feature_key, column_name)
USING (feature_key)
WHERE if(column_name LIKE 'area%', area, quantity) IS NULL
