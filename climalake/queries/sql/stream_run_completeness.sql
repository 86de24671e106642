WITH delivered AS (
    SELECT DISTINCT run_folder, city_code, city_code IN (SELECT city_code FROM locations) AS listed
    FROM raw_days JOIN raw_files USING (file_id)
    WHERE city_code IS NOT NULL
), counts AS (
    SELECT run_folder, count(*) FILTER (listed) AS on_list, count(*) FILTER (NOT listed) AS off_list
    FROM delivered
    GROUP BY ALL
), status AS (
    SELECT run_folder, n_files, last_landed_at, coalesce(on_list, 0) AS n_delivered,
           (SELECT count(DISTINCT city_code) FROM locations) - coalesce(on_list, 0) AS n_missing,
           coalesce(off_list, 0) AS n_unlisted
    FROM (SELECT run_folder, count(*) AS n_files, max(landed_at) AS last_landed_at FROM raw_files GROUP BY ALL)
    LEFT JOIN counts USING (run_folder)
)
SELECT *, n_missing = 0 AS complete FROM status
