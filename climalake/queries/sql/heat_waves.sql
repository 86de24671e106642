WITH ranked AS (
    SELECT city_code, temp_max, count(*) OVER (PARTITION BY city_code ORDER BY temp_max) AS not_above,
           count(*) OVER (PARTITION BY city_code) AS n
    FROM current_days
    WHERE temp_max IS NOT NULL
), thresholds AS (
    SELECT city_code, min(temp_max) AS threshold FROM ranked WHERE 10 * not_above >= 9 * n GROUP BY ALL
), hot AS (
    SELECT *, date - row_number() OVER (PARTITION BY city_code ORDER BY date)::INTEGER AS wave
    FROM current_days JOIN thresholds USING (city_code)
    WHERE temp_max > threshold
)
SELECT city_code, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, threshold,
       max(temp_max) AS peak_temp, first(date ORDER BY temp_max DESC, date) AS peak_date
FROM hot
GROUP BY city_code, wave, threshold
HAVING count(*) >= 3
