WITH series AS (
    SELECT city_code, date, temp_max,
           avg(temp_max) OVER (PARTITION BY city_code ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING) AS week_mean
    FROM current_days
    WHERE temp_max IS NOT NULL
), errors AS (
    SELECT t.city_code, horizon, unnest(['last_value', 'week_mean', 'last_year']) AS method,
           unnest([o.temp_max, o.week_mean, y.temp_max]) - t.temp_max AS miss
    FROM (SELECT *, unnest([1, 3, 7]) AS horizon FROM series) t
    JOIN series o ON o.city_code = t.city_code AND o.date = t.date - horizon
    JOIN series y ON y.city_code = t.city_code AND year(y.date) = year(t.date) - 1
                 AND month(y.date) = month(t.date) AND day(y.date) = day(t.date)
)
SELECT city_code, horizon, method, count(*) AS n_targets,
       avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors
GROUP BY ALL
