SELECT city_code, date, count(*) OVER short AS n_days_7d, count(*) OVER long AS n_days_30d,
       avg(temp_max) OVER short AS avg_max_7d, avg(temp_min) OVER short AS avg_min_7d,
       sum(precip_mm) OVER short AS precip_7d, sum(precip_mm) OVER long AS precip_30d
FROM current_days
WINDOW short AS (PARTITION BY city_code ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       long AS (PARTITION BY city_code ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
