WITH compared AS (
    SELECT city_code, date,
           CASE WHEN w.date IS NULL THEN 'missing'
                WHEN c.date IS NULL THEN 'orphaned'
                WHEN abs(c.temp_max - w.temp_max) > 0.05 OR (c.temp_max IS NULL) != (w.temp_max IS NULL)
                  OR abs(c.temp_min - w.temp_min) > 0.05 OR (c.temp_min IS NULL) != (w.temp_min IS NULL)
                  OR abs(coalesce(c.precip_mm, 0) - coalesce(w.precip_mm, 0)) > 0.05 THEN 'stale'
                ELSE 'matching'
           END AS state
    FROM current_days c FULL JOIN wh_daily w USING (city_code, date)
)
SELECT city_code, count(*) FILTER (state = 'matching') AS n_matching, count(*) FILTER (state = 'stale') AS n_stale,
       count(*) FILTER (state = 'missing') AS n_missing, count(*) FILTER (state = 'orphaned') AS n_orphaned,
       max(date) FILTER (state = 'stale') AS last_stale_date
FROM compared
GROUP BY city_code
