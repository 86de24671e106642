SELECT * FROM wh_daily
UNION ALL BY NAME
SELECT DATE '2025-03-06' AS run_date, city_code, date, round_even(round(COLUMNS('temp_|precip_') * 10, 8), 0) / 10
FROM day_values ANTI JOIN wh_daily USING (city_code, date)
WHERE city_code IS NOT NULL
