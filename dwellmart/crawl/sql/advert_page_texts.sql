-- The text of every wanted element of the advert pages that were served: one row per page, field and item.
-- The patterns know this site's layout and entities; they do not read HTML in general.
WITH pages AS (
    SELECT DISTINCT fetch_id,
           regexp_replace(
               regexp_replace(html, '<!--.*?-->|<script.*?</script>|<style.*?</style>', '<br>', 'gis'),
               '\sdata-\w+="[^"]*"', '', 'g') AS html
    FROM listing_pages
    WHERE status = 200
), fragments AS (
    SELECT fetch_id,
           regexp_extract_all(html, '(?s)titlebar__address(?:["''\s][^>]*)?>(.*?)(?:</[hH]\d>|$)', 1) AS title_address,
           regexp_extract_all(html, '(?s)titlebar__title(?:["''\s][^>]*)?>(.*?)(?:</[hH]\d>|$)', 1) AS title_desc_short,
           regexp_extract_all(html, '(?s)description--title(?:["''\s][^>]*)?>(.*?)(?:</[hH]\d>|$)', 1)
               AS description_title,
           regexp_extract_all(html, '(?s)titlebar__price(?:["''\s][^>]*)?>(.*?)(?:</[pP]>|$)', 1) AS listing_price,
           regexp_extract_all(html, '(?s)description--content(?:["''\s][^>]*)?>(.*?)(?:</section>|$)', 1)
               AS description_content,
           string_split(regexp_extract(html, '(?s)location-container">(.*?)(?:</div>|$)', 1), '<p>')[2:] AS location,
           flatten([string_split(list, '<li>')[2:]
                    FOR list IN regexp_extract_all(html, '(?s)property-features">(.*?)(?:</ul>|$)', 1)]) AS features
    FROM pages
), decoded AS (
    SELECT fetch_id, field, item_no,
           list_reduce(
               ['&nbsp;' || chr(160), '&oacute;ó', '&ntilde;ñ', '&#xED;í', '&#225;á', '&sup2;²',
                '&#127774;' || chr(127774), '&lt;<', '&gt;>', '&quot;"', '&amp;&'],
               lambda text, entity: replace(text, entity[:-2], entity[-1]),
               regexp_replace(fragment, '<[^>]*>', chr(1), 'g')) AS nodes
    FROM (UNPIVOT fragments ON COLUMNS(* EXCLUDE fetch_id) INTO NAME field VALUE found),
         unnest(found) WITH ORDINALITY AS _(fragment, item_no)
)
SELECT fetch_id, field, item_no, regexp_replace(chr(1) || nodes || chr(1), '[\s\pZ]*\x01[\s\pZ]*', '', 'g') AS text
FROM decoded
