WITH rolled AS (
    SELECT city_code, date, temp_max, temp_min, temp_avg, temp_range, coalesce(precip_mm, 0) AS precip_mm,
           avg(temp_max) OVER (city ROWS 6 PRECEDING) AS avg_max_7d,
           avg(temp_min) OVER (city ROWS 6 PRECEDING) AS avg_min_7d,
           avg(temp_max) OVER (city ROWS 13 PRECEDING) AS avg_max_14d,
           avg(temp_min) OVER (city ROWS 13 PRECEDING) AS avg_min_14d
    FROM current_days
    WINDOW city AS (PARTITION BY city_code ORDER BY date)
), compared AS (
    SELECT d.*, y.temp_min AS temp_min_ly, y.temp_max AS temp_max_ly,
           (d.temp_min - y.temp_min) / nullif(y.temp_min, 0) * 100 AS temp_min_yoy_pct,
           (d.temp_max - y.temp_max) / nullif(y.temp_max, 0) * 100 AS temp_max_yoy_pct
    FROM rolled d
    LEFT JOIN current_days y ON d.city_code = y.city_code AND year(d.date) = year(y.date) + 1
                            AND month(d.date) = month(y.date) AND day(d.date) = day(y.date)
)
SELECT city_code, date, round_even(round(COLUMNS('temp_|precip_|avg_') * 10, 8), 0) / 10, DATE '2025-03-06' AS run_date
FROM compared
