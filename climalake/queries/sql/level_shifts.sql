WITH anomalies AS (
    SELECT city_code, date, temp_avg - avg(temp_avg) OVER (PARTITION BY city_code, month(date)) AS anomaly
    FROM current_days
    WHERE temp_avg IS NOT NULL
), splits AS (
    SELECT city_code, date AS shift_date, count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
           avg(anomaly) OVER later - avg(anomaly) OVER earlier AS shift
    FROM anomalies
    WINDOW earlier AS (PARTITION BY city_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY city_code ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT *, shift * shift * n_before * n_after / (n_before + n_after) AS gain
    FROM splits
    WHERE n_before >= 180 AND n_after >= 180 AND n_before + n_after >= 730
    QUALIFY gain >= max(gain) OVER (PARTITION BY city_code) * (1 - 1e-9)
)
SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY shift_date) = 1
