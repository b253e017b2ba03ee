SELECT DISTINCT process_dttm, title_desc_short, title_address, listing_price, listing_id, price_amt,
       try_cast(regexp_replace(listing_price, '[^0-9]', '', 'g') AS BIGINT) AS full_amt,
       if(listing_price LIKE '$%', 'ARS', 'USD') AS currency,
       price_amt != full_amt AS amount_wrong,
       price_amt_units IS DISTINCT FROM currency AS unit_wrong
FROM listing_history
WHERE price_amt IS NOT NULL
  AND regexp_full_match(listing_price, '(\$|USD|U\$S)[\s\pZ\v\x85]*[0-9]{1,3}(\.[0-9]{3}){0,5}')
  AND (amount_wrong OR unit_wrong)
