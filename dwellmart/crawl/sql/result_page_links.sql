-- The card links of every result page that was served. Items of this site are never nested, so a page is
-- cut where each item starts, and an item ends at its first closing div.
WITH pages AS (
    SELECT DISTINCT fetch_id,
           regexp_replace(html, '<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'gis') AS html
    FROM search_pages
    WHERE status = 200
), items AS (
    SELECT fetch_id, split_part(regexp_replace(item, '</div>', chr(1), 'i'), chr(1), 1) AS item, item_no
    FROM pages,
         unnest(regexp_split_to_array(html, '["''=\s]listing__item["''>\s]')[2:]) WITH ORDINALITY AS _(item, item_no)
), cards AS (
    SELECT fetch_id, item_no,
           regexp_extract(item, '<[aA]\s(?:[^>]*\s)?(?i:class)=["''](?:[^"'']*\s)?card["''\s][^>]*') AS card
    FROM items
)
SELECT fetch_id,
       (row_number() OVER (PARTITION BY fetch_id ORDER BY item_no) - 1)::INT AS pos,
       'https://avisos.example' || replace(regexp_extract(card, '(?i)\shref=["'']([^"'']*)', 1), '&amp;', '&')
           AS listing_url
FROM cards
WHERE regexp_matches(card, '(?i)\shref=')
