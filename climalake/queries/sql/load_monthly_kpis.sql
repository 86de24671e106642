SELECT * FROM wh_monthly_kpis
UNION ALL BY NAME
SELECT DATE '2025-03-06' AS run_date, city_code, month, round_even(round(COLUMNS('avg_|total_') * 10, 8), 0) / 10
FROM month_values ANTI JOIN wh_monthly_kpis USING (city_code, month)
WHERE city_code IS NOT NULL
