WITH compared AS (
    SELECT *, (temp_max, temp_min, precip_mm) IS DISTINCT FROM lag((temp_max, temp_min, precip_mm)) OVER runs AS opens
    FROM snapshots
    WINDOW runs AS (PARTITION BY city_code, date ORDER BY run_folder)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city_code, date ORDER BY run_folder) AS version FROM compared
)
SELECT city_code, date, version, min(run_folder) AS valid_from,
       lead(min(run_folder)) OVER (PARTITION BY city_code, date ORDER BY version) AS valid_to,
       count(*) AS n_runs, temp_max, temp_min, precip_mm
FROM numbered
GROUP BY city_code, date, version, temp_max, temp_min, precip_mm
