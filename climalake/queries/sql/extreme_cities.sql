WITH readings AS (
    SELECT city_code, date, strftime(date, '%Y-%m') AS month, unnest(['hottest', 'coldest', 'wettest']) AS kind,
           unnest([temp_max, temp_min, precip_mm]) AS value, unnest([-temp_max, temp_min, -precip_mm]) AS mildness
    FROM current_days
), bests AS (
    SELECT * FROM readings
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_code, month, kind ORDER BY mildness, date) = 1
)
SELECT month, kind, row_number() OVER (PARTITION BY month, kind ORDER BY mildness, date, city_code)::INTEGER AS place,
       city_code, date, value
FROM bests
QUALIFY place <= 10
