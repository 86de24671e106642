WITH readings AS (
    SELECT city_code, date, unnest(['heat', 'cold', 'rain']) AS kind,
           unnest([temp_max, temp_min, precip_mm]) AS value, unnest([-temp_max, temp_min, -precip_mm]) AS mildness
    FROM current_days
), standings AS (
    SELECT *, count(*) OVER earlier AS history, min({'mildness': mildness, 'day': date, 'value': value}) OVER earlier AS best
    FROM readings
    WHERE value IS NOT NULL
    WINDOW earlier AS (PARTITION BY city_code, kind ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT city_code, kind, date, value, best.value AS previous_value, best.day AS previous_date
FROM standings
WHERE history >= 365 AND mildness < best.mildness
