SELECT * REPLACE (strftime(process_dt, '%Y-%m-%d') AS process_dt,
                  strftime(process_dttm, '%Y-%m-%d %H:%M:%S UTC') AS process_dttm)
FROM listing_history
