WITH starts AS (
    SELECT city_code, least(min(date), DATE '2025-02-04') AS first_day
    FROM city_positions LEFT JOIN current_days USING (city_code)
    GROUP BY ALL
), lacking AS (
    SELECT city_code, unnest(generate_series(first_day, DATE '2025-03-05', INTERVAL 1 DAY))::DATE AS date FROM starts
    EXCEPT
    SELECT city_code, date FROM current_days WHERE temp_max + temp_min + precip_mm IS NOT NULL
)
SELECT city_code, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days
FROM (SELECT *, date - row_number() OVER (PARTITION BY city_code ORDER BY date)::INTEGER AS stretch FROM lacking)
GROUP BY city_code, stretch
