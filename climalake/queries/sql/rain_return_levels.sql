WITH ranked AS (
    SELECT city_code, date, precip_mm, count(*) OVER (PARTITION BY city_code) AS n_days,
           count(*) OVER (PARTITION BY city_code ORDER BY precip_mm) AS n_not_above
    FROM current_days
    WHERE precip_mm IS NOT NULL
), stormy AS (
    SELECT *, min(precip_mm) FILTER (100 * n_not_above >= 95 * n_days) OVER (PARTITION BY city_code) AS threshold
    FROM ranked
    QUALIFY precip_mm > threshold
), storms AS (
    SELECT city_code, n_days, threshold, storm, max(precip_mm) - threshold AS excess
    FROM (SELECT *, date - (row_number() OVER (PARTITION BY city_code ORDER BY date))::INT AS storm FROM stormy)
    GROUP BY city_code, n_days, threshold, storm
), fits AS (
    SELECT city_code, n_days, count(*) AS n_storms, threshold,
           (1 - avg(excess) ^ 2 / var_samp(excess)) / 2 AS shape, avg(excess) * (1 - shape) AS scale
    FROM storms
    GROUP BY city_code, n_days, threshold
    HAVING n_days >= 730 AND n_storms >= 10 AND min(excess) < max(excess)
)
SELECT city_code, return_years, n_days, n_storms, threshold, shape, scale,
       threshold + scale * if(abs(shape) <= 1e-9, ln(r), (r ^ shape - 1) / shape) AS level_mm
FROM (SELECT *, return_years * 365.25::DOUBLE * n_storms / n_days AS r FROM fits, unnest([2, 10, 50]) AS t(return_years))
