WITH days AS (SELECT process_dt, count(*) AS n FROM listing_history GROUP BY process_dt)
SELECT process_dt + 1 AS gap_start, lead(process_dt) OVER later - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS n_days,
       n AS rows_before, lead(n) OVER later AS rows_after
FROM days
WINDOW later AS (ORDER BY process_dt)
QUALIFY n_days > 0
