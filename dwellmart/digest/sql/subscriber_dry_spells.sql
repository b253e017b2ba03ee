WITH days AS (
    SELECT process_dt, row_number() OVER (ORDER BY process_dt) AS day_no FROM listing_history GROUP BY process_dt
), hits AS (
    SELECT subscriber_id, process_dt, day_no,
           day_no - lag(day_no, 1, 0) OVER (PARTITION BY subscriber_id ORDER BY day_no) - 1 AS dry_before
    FROM subscribers JOIN listing_history USING (address_zone) JOIN days USING (process_dt)
    WHERE (min_baths IS NULL OR baths_qty >= min_baths)
      AND (min_dorms IS NULL OR dorms_qty >= min_dorms)
      AND (min_sup_m2 IS NULL OR area_built >= min_sup_m2)
    GROUP BY subscriber_id, process_dt, day_no
), spells AS (
    SELECT subscriber_id, count(day_no) AS n_hit_days, max(process_dt) AS last_hit,
           (SELECT count(*) FROM days) - coalesce(max(day_no), 0) AS current_dry, max(dry_before) AS longest_before
    FROM subscribers LEFT JOIN hits USING (subscriber_id)
    GROUP BY subscriber_id
)
SELECT subscriber_id, n_hit_days, last_hit, current_dry, greatest(current_dry, longest_before) AS longest_dry
FROM spells
