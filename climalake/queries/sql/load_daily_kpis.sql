WITH oldest AS (
    SELECT DATE '2025-03-06' AS run_date, city_code,
           temp_min AS avg_temp_min, temp_max AS avg_temp_max, precip_mm AS avg_precip_mm
    FROM day_values
    WHERE city_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY date) = 1
)
SELECT * FROM wh_daily_kpis
UNION ALL BY NAME
SELECT run_date, city_code, round_even(round(COLUMNS('avg_') * 10, 8), 0) / 10
FROM oldest ANTI JOIN wh_daily_kpis USING (city_code, run_date)
