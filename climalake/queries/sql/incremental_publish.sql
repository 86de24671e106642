WITH months AS (
    SELECT city_code, strftime(date, '%Y-%m') AS month,
           avg(temp_min) AS avg_temp_min, avg(temp_max) AS avg_temp_max, avg(temp_avg) AS avg_temp_avg,
           coalesce(fsum(precip_mm), 0) AS total_precip
    FROM raw_days
    WHERE city_code IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT city_code, month, round_even(round(COLUMNS('avg_|total_') * 10, 8), 0) / 10 FROM months
UNION ALL BY NAME
SELECT * EXCLUDE (run_date) FROM wh_monthly_kpis ANTI JOIN months USING (city_code, month)
