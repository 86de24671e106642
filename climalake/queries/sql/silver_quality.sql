SELECT run_folder, count(*) AS n_rows, count(DISTINCT city_code) AS n_cities,
       min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (city_code IS NULL OR date IS NULL) AS null_keys,
       count(*) FILTER (temp_max IS NULL OR temp_min IS NULL) AS null_temps,
       count(*) FILTER (precip_mm IS NULL) AS null_precip,
       count(*) FILTER (temp_max < temp_min) AS inverted,
       count(*) FILTER (precip_mm < 0) AS negative_precip,
       count(*) FILTER (date < run_folder - 30 OR date >= run_folder) AS outside_window
FROM silver_rows
GROUP BY run_folder
