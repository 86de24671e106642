WITH months AS (
    SELECT city_code, strftime(date, '%Y-%m') AS month,
           avg(temp_min) AS avg_temp_min, avg(temp_max) AS avg_temp_max, avg(temp_avg) AS avg_temp_avg,
           coalesce(fsum(precip_mm), 0) AS total_precip
    FROM current_days
    GROUP BY ALL
), incoming AS (
    SELECT DATE '2025-03-06' AS run_date, city_code, month, round_even(round(COLUMNS('avg_|total_') * 10, 8), 0) / 10
    FROM months
)
SELECT *, 'kept' AS action FROM wh_monthly_kpis ANTI JOIN incoming USING (city_code, month)
UNION ALL
SELECT *, 'updated' FROM incoming SEMI JOIN wh_monthly_kpis USING (city_code, month)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN wh_monthly_kpis USING (city_code, month)
