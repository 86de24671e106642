WITH reported AS (
    SELECT city_code, strftime(date, '%Y-%m') AS month, count(*) AS n_rows,
           round_even(round(coalesce(fsum(precip_mm), 0) * 10, 8), 0) / 10 AS reported_mm
    FROM silver_rows
    GROUP BY ALL
), actual AS (
    SELECT city_code, strftime(date, '%Y-%m') AS month, count(*) AS n_days,
           round_even(round(coalesce(fsum(precip_mm), 0) * 10, 8), 0) / 10 AS actual_mm
    FROM current_days
    GROUP BY ALL
)
SELECT city_code, month, n_rows, n_days, reported_mm, actual_mm,
       if(actual_mm > 0, reported_mm / actual_mm, NULL) AS factor
FROM reported JOIN actual USING (city_code, month)
