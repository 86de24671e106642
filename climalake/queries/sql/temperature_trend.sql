-- The sine and then the cosine are regressed out of the other terms, which leaves a simple regression on time.
WITH terms AS (
    SELECT city_code, temp_avg AS y, (date - DATE '2020-01-01') / 365.25 AS t,
           sin(2 * pi() * t) AS s, cos(2 * pi() * t) AS c
    FROM current_days
    WHERE temp_avg IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY city_code) >= 730
), beside_sine AS (
    SELECT *, y - regr_slope(y, s) OVER city * s AS y1, t - regr_slope(t, s) OVER city * s AS t1,
           c - regr_slope(c, s) OVER city * s AS c1
    FROM terms
    WINDOW city AS (PARTITION BY city_code)
), beside_cycle AS (
    SELECT *, y1 - regr_slope(y1, c1) OVER city * c1 AS y2, t1 - regr_slope(t1, c1) OVER city * c1 AS t2
    FROM beside_sine
    WINDOW city AS (PARTITION BY city_code)
), with_trend AS (
    SELECT *, regr_slope(y2, t2) OVER (PARTITION BY city_code) AS per_t FROM beside_cycle
), with_cosine AS (
    SELECT *, regr_slope(y1 - per_t * t1, c1) OVER (PARTITION BY city_code) AS per_c FROM with_trend
), with_sine AS (
    SELECT *, regr_slope(y - per_t * t - per_c * c, s) OVER (PARTITION BY city_code) AS per_s FROM with_cosine
)
SELECT city_code, count(*) AS n_days, 10 * any_value(per_t) AS trend_per_decade,
       sqrt(any_value(per_s * per_s + per_c * per_c)) AS seasonal_amplitude,
       stddev_pop(y - per_t * t - per_s * s - per_c * c) AS rmse
FROM with_sine
GROUP BY city_code
