WITH counted AS (
    SELECT subscriber_id, counts.*
    FROM subscribers, LATERAL (
        SELECT count(*) FILTER (baths AND dorms AND area) AS n_match,
               count(*) FILTER (dorms AND area) AS n_without_baths,
               count(*) FILTER (baths AND area) AS n_without_dorms,
               count(*) FILTER (baths AND dorms) AS n_without_area
        FROM (
            SELECT min_baths IS NULL OR baths_qty >= min_baths AS baths,
                   min_dorms IS NULL OR dorms_qty >= min_dorms AS dorms,
                   min_sup_m2 IS NULL OR area_built >= min_sup_m2 AS area
            FROM (SELECT DISTINCT * FROM listing_history)
        )
    ) counts
)
SELECT *, CASE greatest(n_without_baths, n_without_dorms, n_without_area)
              WHEN n_match THEN NULL WHEN n_without_baths THEN 'baths' WHEN n_without_dorms THEN 'dorms' ELSE 'area'
          END AS loosen
FROM counted
