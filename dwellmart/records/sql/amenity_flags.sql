-- uses: feature_readings
SELECT record_id,
       count(*) FILTER (offered AND feature_key = 'Ascensor') > 0 AS elevator_ind,
       count(*) FILTER (offered AND feature_key = 'Permite Mascotas') > 0 AS pets_ind,
       count(*) FILTER (offered AND feature_key = 'Gimnasio') > 0 AS gym_ind,
       count(*) FILTER (offered AND feature_key = 'Terraza') > 0 AS rooftop_ind,
       count(*) FILTER (offered AND feature_key = 'Pileta') > 0 AS pool_ind,
       count(*) FILTER (offered AND feature_key = 'Parrilla') > 0 AS grill_ind,
       count(*) FILTER (offered AND feature_key = 'Solarium') > 0 AS solarium_ind
FROM feature_readings
GROUP BY record_id
