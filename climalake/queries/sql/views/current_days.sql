SELECT * FROM silver_rows
WHERE city_code IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_code, date ORDER BY run_folder DESC, row_id) = 1
