-- uses: peso_rentals
WITH RECURSIVE cuts AS (
    SELECT address_zone, 0 AS cut, list(ln(per_m2)) AS kept FROM peso_rentals GROUP BY address_zone
    UNION ALL
    SELECT address_zone, cut + 1, [value FOR value IN kept IF abs(value - mean) <= reach] AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) + 1e-9 AS reach FROM cuts WHERE len(kept) > 1)
    WHERE len(remaining) < len(kept)
)
SELECT address_zone, max(len(kept)) AS n_rows, min(len(kept)) AS n_kept, max(cut) AS n_rounds,
       exp(arg_max(list_avg(kept), cut)) AS typical_per_m2
FROM cuts
GROUP BY address_zone
