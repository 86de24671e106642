WITH offered AS (
    SELECT DISTINCT run_folder, city_code, date FROM silver_history
), runs AS (
    SELECT run_folder, count(*) AS rows_offered, count(*) FILTER (city_code IS NULL OR date IS NULL) AS null_keys
    FROM offered
    GROUP BY ALL
), inserted AS (
    SELECT min(run_folder) AS run_folder
    FROM offered JOIN runs USING (run_folder) ANTI JOIN wh_silver USING (city_code, date)
    WHERE null_keys = 0
    GROUP BY city_code, date
)
SELECT *, null_keys = 0 AS committed,
       (SELECT count(*) FROM inserted WHERE inserted.run_folder = runs.run_folder) AS rows_inserted
FROM runs
