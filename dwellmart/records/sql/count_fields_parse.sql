-- uses: feature_readings
SELECT record_id,
       max(quantity) FILTER (feature_key = 'Cant. Ambientes') AS room_qty,
       max(quantity) FILTER (feature_key = 'Cant. Dormitorios') AS dorms_qty,
       max(quantity) FILTER (feature_key = 'Cant. Baños') AS baths_qty,
       max(quantity) FILTER (feature_key = 'Cant. Cocheras') AS parking_qty,
       max(quantity) FILTER (feature_key = 'Antiguedad') AS property_age
FROM feature_readings
GROUP BY record_id
