-- uses: scraped_records_load, preference_edits_validation
WITH days AS (
    SELECT run_ts::DATE AS process_dt, max(run_ts) AS cut_off FROM scraped_listings GROUP BY ALL
), valid AS (
    SELECT DISTINCT * EXCLUDE settings FROM preference_edits JOIN preference_edits_validation USING (edit_id)
    WHERE verdict = 'ok'
), readers AS (
    SELECT process_dt, edit_id, s.* REPLACE (coalesce(v.min_baths, s.min_baths) AS min_baths,
                                             coalesce(v.min_dorms, s.min_dorms) AS min_dorms,
                                             coalesce(v.min_sup_m2, s.min_sup_m2) AS min_sup_m2)
    FROM days JOIN subscribers s ON email IS NOT NULL
    LEFT JOIN valid v ON v.subscriber_id = s.subscriber_id AND edited_at <= cut_off
    QUALIFY row_number() OVER (PARTITION BY process_dt, s.subscriber_id ORDER BY edited_at DESC, edit_id DESC) = 1
), matches AS (
    SELECT DISTINCT process_dt, subscriber_id, listing_id, listing_url
    FROM readers JOIN scraped_records_load USING (process_dt, address_zone)
    WHERE (min_baths IS NULL OR baths_qty >= min_baths)
      AND (min_dorms IS NULL OR dorms_qty >= min_dorms)
      AND (min_sup_m2 IS NULL OR area_built >= min_sup_m2)
      AND (max_price IS NULL OR price_units IS NULL OR (price_amt_units = price_units AND price_amt <= max_price))
      AND list_has_any(amenities, list_where(
              ['elevator', 'pets', 'gym', 'rooftop', 'pool', 'grill', 'solarium'],
              [NOT elevator_ind, NOT pets_ind, NOT gym_ind, NOT rooftop_ind, NOT pool_ind, NOT grill_ind,
               NOT solarium_ind])) IS NOT TRUE
)
SELECT process_dt, subscriber_id, edit_id, email AS recipient, 'Nuevas propiedades en Alquiler' AS subject,
       count(listing_id) AS n_match,
       coalesce(string_agg(format('<p><a href=''{0}''>{0}</a></p>', listing_url), chr(10)
                           ORDER BY listing_id, listing_url), '') AS links
FROM readers LEFT JOIN matches USING (process_dt, subscriber_id)
GROUP BY process_dt, subscriber_id, edit_id, email
