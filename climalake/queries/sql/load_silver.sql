SELECT * FROM wh_silver
UNION ALL
SELECT city_code, date, temp_min, temp_max, temp_avg, NULL, precip_mm, coalesce(run_date, run_folder)
FROM snapshots ANTI JOIN wh_silver USING (city_code, date)
QUALIFY row_number() OVER (PARTITION BY city_code, date ORDER BY run_folder) = 1
