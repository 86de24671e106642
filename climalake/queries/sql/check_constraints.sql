SELECT run_folder, city_code, date,
       CASE WHEN city_code IS NULL THEN 'null_city'
            WHEN date IS NULL THEN 'null_date'
            WHEN count(DISTINCT (temp_max, temp_min, precip_mm)) > 1 THEN 'conflicting'
            ELSE 'repeated'
       END AS violation,
       count(*) AS n_rows, min(row_id) AS first_row_id
FROM silver_rows
GROUP BY run_folder, city_code, date
HAVING city_code IS NULL OR date IS NULL OR count(*) > 1
