WITH board AS (
    SELECT city_code, date, temp_max, temp_min, precip_mm,
           avg(temp_max) OVER (city ROWS 6 PRECEDING) AS avg_max_7d,
           avg(temp_min) OVER (city ROWS 6 PRECEDING) AS avg_min_7d,
           avg(temp_max) OVER (city ROWS 13 PRECEDING) AS avg_max_14d,
           avg(temp_min) OVER (city ROWS 13 PRECEDING) AS avg_min_14d
    FROM current_days
    WINDOW city AS (PARTITION BY city_code ORDER BY date)
    QUALIFY date = max(date) OVER (PARTITION BY city_code)
)
SELECT city_code, date, round_even(round(COLUMNS('temp_|precip_|avg_') * 10, 8), 0) / 10 FROM board
