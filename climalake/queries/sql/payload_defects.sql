SELECT file_id, position, run_folder, city_code, list_min(lengths) AS days_kept,
       list_max(lengths) - list_min(lengths) AS days_lost, coalesce(undated, 0) AS bad_dates
FROM raw_payloads
LEFT JOIN (SELECT file_id, position, count(*) AS undated FROM raw_days WHERE date IS NULL GROUP BY ALL)
USING (file_id, position)
WHERE city_code IS NULL OR days_kept = 0 OR days_lost > 0 OR bad_dates > 0
