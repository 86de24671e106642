WITH norms AS (
    SELECT city_code, date,
           if(count(temp_max) OVER week >= 3, median(temp_max) OVER week, NULL) AS max_norm,
           if(count(temp_min) OVER week >= 3, median(temp_min) OVER week, NULL) AS min_norm
    FROM current_days
    WINDOW week AS (
        PARTITION BY city_code ORDER BY date RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 3 DAY FOLLOWING
    )
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY city_code, date ORDER BY run_folder DESC, row_id) AS age,
           coalesce(
               temp_min > temp_max OR abs(temp_max - max_norm) > 15 + 1e-9 OR abs(temp_min - min_norm) > 15 + 1e-9, false
           ) AS bad_temperature,
           NOT bad_temperature AND temp_max IS NOT NULL AND temp_min IS NOT NULL AS good_temperature
    FROM silver_rows JOIN norms USING (city_code, date)
)
SELECT city_code, date,
       arg_min(temp_max, age) FILTER (good_temperature) AS temp_max,
       arg_min(temp_min, age) FILTER (good_temperature) AS temp_min,
       arg_min(precip_mm, age) FILTER (precip_mm >= 0) AS precip_mm,
       arg_min(run_folder, age) FILTER (good_temperature) AS temp_run,
       arg_min(run_folder, age) FILTER (precip_mm >= 0) AS precip_run,
       count(*) FILTER (bad_temperature OR precip_mm < 0) AS n_failed
FROM judged
GROUP BY city_code, date
