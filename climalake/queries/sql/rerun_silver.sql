WITH stored AS (
    SELECT run_date AS run_folder, city_code, temp_max, precip_mm FROM raw_days
    UNION ALL
    SELECT run_folder, city_code, temp_max, precip_mm FROM silver_rows ANTI JOIN raw_files USING (run_folder)
), runs AS (
    SELECT run_folder FROM raw_files UNION SELECT run_folder FROM silver_history
)
SELECT r.run_folder, r.run_folder IN (SELECT run_folder FROM raw_files) AS cleaned, count(s.run_folder) AS n_rows,
       count(DISTINCT city_code) AS n_cities, count(precip_mm) AS n_precip, max(temp_max) AS highest_temp
FROM runs r LEFT JOIN stored s ON r.run_folder = s.run_folder
GROUP BY r.run_folder
