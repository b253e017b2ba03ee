WITH RECURSIVE baskets AS (
    SELECT listing_url, [item FOR item IN list_distinct(features) IF item != '' AND NOT contains(item, ':')] AS items
    FROM scraped_listings
    QUALIFY row_number() OVER (PARTITION BY listing_url ORDER BY run_ts DESC, record_id DESC) = 1
), subsets AS (
    SELECT items, item AS bundle, item AS last_item, 1 AS n_items FROM baskets, unnest(items) AS _(item)
    UNION ALL
    SELECT items, bundle || ':' || item, item, n_items + 1 FROM subsets, unnest(items) AS _(item) WHERE item > last_item
)
SELECT bundle, n_items, count(*) AS n_baskets, count(*) / (SELECT count(*) FROM baskets) AS support
FROM subsets
WHERE n_items >= 2
GROUP BY bundle, n_items
HAVING count(*) >= 2 AND count(*) * 50 >= (SELECT count(*) FROM baskets)
