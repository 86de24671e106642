WITH months AS (
    SELECT city_code, year(date) AS y, month(date) AS m, count(*) AS n_days, avg(temp_avg) AS mean_temp,
           coalesce(sum(precip_mm), 0) AS total_precip
    FROM current_days
    GROUP BY ALL
), running AS (
    SELECT *, sum(total_precip) OVER (PARTITION BY city_code, y ORDER BY m) AS precip_ytd FROM months
)
SELECT a.city_code, printf('%04d-%02d', a.y, a.m) AS month, a.n_days, a.mean_temp, a.total_precip, a.precip_ytd,
       b.mean_temp AS mean_temp_ly, b.total_precip AS total_precip_ly, b.precip_ytd AS precip_ytd_ly,
       a.mean_temp - b.mean_temp AS temp_change
FROM running a LEFT JOIN running b ON a.city_code = b.city_code AND a.y = b.y + 1 AND a.m = b.m
