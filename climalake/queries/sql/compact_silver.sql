SELECT city_code, date, temp_max, temp_min, precip_mm, temp_avg, temp_range, first_run, run_folder AS last_run, n_runs
FROM current_days
JOIN (SELECT city_code, date, min(run_folder) AS first_run, count(*) AS n_runs FROM snapshots GROUP BY ALL)
USING (city_code, date)
