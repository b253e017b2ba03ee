SELECT rate_date, ars_per_usd AS rate FROM usd_rates WHERE ars_per_usd > 0 AND isfinite(ars_per_usd)
