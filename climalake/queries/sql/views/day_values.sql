SELECT city_code, date, count(*) AS n_rows,
       max(temp_max) AS temp_max, min(temp_min) AS temp_min, avg(temp_avg) AS temp_avg,
       avg(temp_range) AS temp_range, coalesce(fsum(precip_mm), 0) AS precip_mm
FROM silver_rows
WHERE date IS NOT NULL
GROUP BY ALL
