WITH RECURSIVE series AS (
    SELECT city_code, date, temp_avg, row_number() OVER (PARTITION BY city_code ORDER BY date) AS n
    FROM current_days
    WHERE temp_avg IS NOT NULL
), steps AS (
    SELECT *, temp_avg AS smoothed FROM series WHERE n = 1
    UNION ALL
    SELECT s.*, 0.2 * s.temp_avg + 0.8 * p.smoothed
    FROM steps p JOIN series s ON s.city_code = p.city_code AND s.n = p.n + 1
)
SELECT city_code, date, temp_avg, smoothed FROM steps
