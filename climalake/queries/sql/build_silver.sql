SELECT run_date, city_code, date, temp_max, temp_min, precip_mm, temp_avg, temp_range
FROM raw_days
WHERE run_date = (SELECT max(run_folder) FROM raw_files)
