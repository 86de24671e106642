WITH fetched AS (
    SELECT city_code, count(DISTINCT run_folder) AS runs, max(run_folder) AS last_run, max(date) AS last_date
    FROM snapshots
    GROUP BY ALL
)
SELECT city_code, coalesce(listings, 0) AS n_locations, coalesce(runs, 0) AS n_runs, last_run, last_date,
       DATE '2025-03-05' - last_date AS days_behind,
       CASE WHEN listings IS NULL THEN 'unlisted' WHEN runs IS NULL THEN 'never_fetched'
            WHEN days_behind > 0 THEN 'lagging' ELSE 'current'
       END AS state
FROM fetched FULL JOIN (SELECT city_code, count(*) AS listings FROM locations GROUP BY ALL) USING (city_code)
