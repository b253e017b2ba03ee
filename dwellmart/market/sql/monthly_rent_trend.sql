-- uses: peso_rentals
WITH months AS (
    SELECT address_zone, month_start, count(*) AS n_rows, median(per_m2) AS median_per_m2 FROM peso_rentals GROUP BY ALL
)
SELECT *,
       median_per_m2 / (SELECT median_per_m2 FROM months
                        WHERE address_zone = own.address_zone
                          AND month_start = own.month_start - INTERVAL 1 MONTH) AS ratio_to_previous,
       (SELECT median(per_m2) FROM peso_rentals
        WHERE address_zone = own.address_zone
          AND month_start BETWEEN own.month_start - INTERVAL 2 MONTH AND own.month_start) AS median_3_months
FROM months own
