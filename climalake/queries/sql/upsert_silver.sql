SELECT * FROM wh_silver ANTI JOIN current_days USING (city_code, date)
UNION ALL
SELECT city_code, date, c.temp_min, c.temp_max, c.temp_avg, w.temp_range, c.precip_mm, coalesce(c.run_date, run_folder)
FROM current_days c LEFT JOIN wh_silver w USING (city_code, date)
