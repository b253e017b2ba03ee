WITH counted AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (length(title_address) > 150 OR length(title_desc_short) > 150
                            OR length(description_content) > 5000) AS text_too_long,
           count(*) FILTER (listing_id != string_split(listing_url, '--')[-1]) AS id_mismatch,
           count(*) FILTER (process_dt != process_dttm::DATE) AS date_mismatch,
           count(*) FILTER (informs_price_ind = (price_amt IS NULL)) AS price_flag,
           count(*) FILTER (expenses_ind = (expenses_amt IS NULL)) AS expenses_flag,
           count(price_amt) FILTER (listing_price = 'Consultar precio') AS hidden_price,
           count(*) FILTER (process_dttm > first_dttm) AS appended_again
    FROM (SELECT *, min(process_dttm) OVER (PARTITION BY listing_id) AS first_dttm FROM listing_history)
)
SELECT rule_name, n_rows, n_failed FROM counted UNPIVOT (n_failed FOR rule_name IN (COLUMNS(* EXCLUDE n_rows)))
