SELECT run_date, city_code, date, temp_min, temp_max, precip_mm
FROM (SELECT * REPLACE (coalesce(run_date, run_folder) AS run_date) FROM silver_rows)
WHERE city_code IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_date, city_code, date ORDER BY run_folder, row_id) = 1
