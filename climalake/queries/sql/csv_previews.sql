SELECT run_folder, row_number() OVER (PARTITION BY run_folder ORDER BY row_id) AS position, run_date,
       nullif(city_code, '') AS city_code, date, temp_max, temp_min, precip_mm, temp_avg, temp_range
FROM silver_rows
QUALIFY position <= 200
