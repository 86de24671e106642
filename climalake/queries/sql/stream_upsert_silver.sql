SELECT city_code, date, temp_min, temp_max, temp_avg, temp_range, precip_mm, run_date
FROM (SELECT * FROM raw_days UNION ALL BY NAME SELECT * FROM wh_silver)
WHERE city_code IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_code, date ORDER BY run_date DESC NULLS LAST, file_id NULLS LAST, position, i
) = 1
