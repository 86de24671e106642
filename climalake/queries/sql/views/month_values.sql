SELECT city_code, strftime(date, '%Y-%m') AS month,
       avg(temp_min) AS avg_temp_min, avg(temp_max) AS avg_temp_max, avg(temp_avg) AS avg_temp_avg,
       coalesce(fsum(precip_mm), 0) AS total_precip
FROM silver_rows
WHERE date IS NOT NULL
GROUP BY ALL
