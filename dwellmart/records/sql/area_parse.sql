-- uses: feature_readings
SELECT record_id,
       max(area) FILTER (feature_key = 'Sup. Cubierta') AS area_built,
       max(unit) FILTER (feature_key = 'Sup. Cubierta') AS area_built_units,
       max(area) FILTER (feature_key = 'Sup. Descubierta') AS area_not_built,
       max(unit) FILTER (feature_key = 'Sup. Descubierta') AS area_not_built_units
FROM feature_readings
GROUP BY record_id
