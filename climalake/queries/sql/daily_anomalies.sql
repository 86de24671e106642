WITH numbered AS (
    SELECT city_code, date, temp_avg, dayofyear(make_date(2024, month(date), day(date))) AS n
    FROM current_days
    WHERE temp_avg IS NOT NULL
), baselines AS (
    SELECT city_code, (n + step + 365) % 366 + 1 AS n,
           count(*) AS n_baseline, avg(temp_avg) AS normal, stddev_samp(temp_avg) AS spread
    FROM (SELECT *, unnest(range(-7, 8)) AS step FROM numbered)
    GROUP BY 1, 2
)
SELECT city_code, date, temp_avg, n_baseline, normal, temp_avg - normal AS anomaly,
       if(spread >= 0.001, (temp_avg - normal) / spread, NULL) AS z_score
FROM numbered JOIN baselines USING (city_code, n)
