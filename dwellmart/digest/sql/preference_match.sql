-- uses: latest_batch_report
SELECT * FROM latest_batch_report WHERE dorms_qty >= 2 AND baths_qty >= 2 AND area_built >= 100
