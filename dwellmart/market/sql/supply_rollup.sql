SELECT (3 - grouping(sell_or_rent_ind) - grouping(unit_type) - grouping(room_qty))::INT AS depth,
       sell_or_rent_ind, unit_type, room_qty, count(*) AS n_rows, count(DISTINCT listing_id) AS n_listings,
       avg(informs_price_ind::INT) AS priced_share, avg(area_built) FILTER (area_built > 0) AS mean_area
FROM listing_history
GROUP BY ROLLUP (sell_or_rent_ind, unit_type, room_qty)
HAVING count(*) > 0
