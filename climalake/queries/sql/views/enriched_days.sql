WITH rolled AS (
    SELECT * EXCLUDE (n_rows),
           avg(temp_max) OVER (city ROWS 6 PRECEDING) AS avg_max_7d,
           avg(temp_min) OVER (city ROWS 6 PRECEDING) AS avg_min_7d,
           avg(temp_max) OVER (city ROWS 13 PRECEDING) AS avg_max_14d,
           avg(temp_min) OVER (city ROWS 13 PRECEDING) AS avg_min_14d
    FROM day_values
    WHERE city_code IS NOT NULL
    WINDOW city AS (PARTITION BY city_code ORDER BY date)
    UNION ALL BY NAME
    SELECT * EXCLUDE (n_rows) FROM day_values WHERE city_code IS NULL
)
SELECT d.*, y.temp_min AS temp_min_ly, y.temp_max AS temp_max_ly,
       (d.temp_min - y.temp_min) / nullif(y.temp_min, 0) * 100 AS temp_min_yoy_pct,
       (d.temp_max - y.temp_max) / nullif(y.temp_max, 0) * 100 AS temp_max_yoy_pct
FROM rolled d
LEFT JOIN day_values y ON d.city_code IS NOT DISTINCT FROM y.city_code AND d.date = (y.date + INTERVAL 1 YEAR)::DATE
