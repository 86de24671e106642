WITH changes AS (
    SELECT unnest(['temp_max', 'temp_min', 'precip_mm']) AS measure, s.run_folder - date AS age_days,
           abs(unnest([s.temp_max - f.temp_max, s.temp_min - f.temp_min, s.precip_mm - f.precip_mm])) AS change
    FROM snapshots s JOIN current_days f USING (city_code, date)
    WHERE s.run_folder < f.run_folder
)
SELECT measure, age_days, count(*) AS n_compared, count(*) FILTER (change > 0) AS n_revised,
       avg(change) AS mean_abs_change, max(change) AS max_abs_change
FROM changes
WHERE change IS NOT NULL
GROUP BY ALL
