WITH RECURSIVE adverts AS (
    SELECT * FROM listing_history WHERE listing_id != ''
), links AS (
    SELECT a.listing_id AS one, b.listing_id AS other
    FROM adverts a JOIN adverts b USING (title_desc_short, title_address)
    WHERE title_address != ''
    UNION
    SELECT a.listing_id, b.listing_id
    FROM adverts a JOIN adverts b USING (description_content)
    WHERE length(description_content) >= 100
), reachable AS (
    SELECT listing_id, listing_id AS reached FROM adverts
    UNION
    SELECT listing_id, other FROM reachable JOIN links ON one = reached
)
SELECT listing_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size
FROM reachable GROUP BY listing_id
