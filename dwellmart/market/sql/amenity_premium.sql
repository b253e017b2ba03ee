-- uses: peso_rentals
WITH relative AS (
    SELECT *, per_m2 / median(per_m2) OVER (PARTITION BY address_zone) AS ratio FROM peso_rentals
), offers AS (
    SELECT replace(flag, '_ind', '') AS amenity, offered, ratio
    FROM relative
    UNPIVOT (offered FOR flag IN (elevator_ind, pets_ind, gym_ind, rooftop_ind, pool_ind, grill_ind, solarium_ind))
)
SELECT amenity, count(*) FILTER (offered) AS n_with, count(*) FILTER (NOT offered) AS n_without,
       median(ratio) FILTER (offered) AS median_with, median(ratio) FILTER (NOT offered) AS median_without,
       median_with / median_without AS premium
FROM unnest(['elevator', 'pets', 'gym', 'rooftop', 'pool', 'grill', 'solarium']) AS _(amenity)
LEFT JOIN offers USING (amenity)
GROUP BY amenity
