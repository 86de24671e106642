WITH calendar AS (
    SELECT city_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM current_days
    GROUP BY city_code
), known AS (
    UNPIVOT (SELECT city_code, date, temp_max, temp_min FROM current_days) ON temp_max, temp_min
), bridged AS (
    SELECT c.city_code, c.date, c.name, a.date < b.date AND b.date - a.date <= 8 AS filled,
           CASE WHEN a.date = c.date THEN a.value
                WHEN filled THEN a.value + (b.value - a.value) * (c.date - a.date) / (b.date - a.date)
           END AS reading
    FROM (SELECT *, unnest(['temp_max', 'temp_min']) AS name FROM calendar) c
    ASOF LEFT JOIN known a ON c.city_code = a.city_code AND c.name = a.name AND c.date >= a.date
    ASOF LEFT JOIN known b ON c.city_code = b.city_code AND c.name = b.name AND c.date <= b.date
)
SELECT city_code, date, high.reading AS temp_max, low.reading AS temp_min,
       coalesce(high.filled, false) AS max_filled, coalesce(low.filled, false) AS min_filled
FROM bridged high JOIN bridged low USING (city_code, date)
WHERE high.name = 'temp_max' AND low.name = 'temp_min'
