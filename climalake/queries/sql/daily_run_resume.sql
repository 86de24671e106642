WITH months AS (
    SELECT city_code, strftime(date, '%Y-%m') AS month,
           avg(temp_min) AS avg_temp_min, avg(temp_max) AS avg_temp_max, avg(temp_avg) AS avg_temp_avg,
           coalesce(fsum(precip_mm), 0) AS total_precip
    FROM silver_after_fetch
    GROUP BY ALL
)
SELECT * FROM wh_monthly_kpis
UNION ALL BY NAME
SELECT DATE '2025-03-11' AS run_date, city_code, month, round_even(round(COLUMNS('avg_|total_') * 10, 8), 0) / 10
FROM months ANTI JOIN wh_monthly_kpis USING (city_code, month)
