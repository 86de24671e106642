WITH averages AS (
    SELECT city_code, count(*) AS n_days,
           avg(temp_min) AS avg_temp_min, avg(temp_max) AS avg_temp_max, avg(precip_mm) AS avg_precip_mm
    FROM day_values
    GROUP BY ALL
)
SELECT city_code, n_days, round_even(round(COLUMNS('avg_') * 10, 8), 0) / 10, DATE '2025-03-06' AS run_date
FROM averages
