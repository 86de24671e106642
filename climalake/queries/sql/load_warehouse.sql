WITH offered AS (
    SELECT 'wh_silver' AS table_name, run_folder, city_code, date::VARCHAR AS time_key FROM silver_history
    UNION SELECT 'wh_daily', NULL, city_code, date::VARCHAR FROM day_values
    UNION SELECT 'wh_monthly_kpis', NULL, city_code, month FROM month_values
    UNION SELECT 'wh_daily_kpis', NULL, city_code, '2025-03-06' FROM day_values
), stored AS (
    SELECT 'wh_silver' AS table_name, city_code, date::VARCHAR AS time_key FROM wh_silver
    UNION ALL SELECT 'wh_daily', city_code, date::VARCHAR FROM wh_daily
    UNION ALL SELECT 'wh_monthly_kpis', city_code, month FROM wh_monthly_kpis
    UNION ALL SELECT 'wh_daily_kpis', city_code, run_date::VARCHAR FROM wh_daily_kpis
), inserted AS (
    SELECT table_name, city_code, time_key FROM offered WHERE city_code IS NOT NULL AND time_key IS NOT NULL
    EXCEPT SELECT * FROM stored
)
SELECT name AS table_name,
       (SELECT count(*) FROM stored s WHERE s.table_name = name) AS rows_before,
       (SELECT count(*) FROM offered o WHERE o.table_name = name) AS rows_offered,
       (SELECT count(*) FROM offered o WHERE o.table_name = name AND (city_code || time_key) IS NULL) AS rows_rejected,
       (SELECT count(*) FROM inserted i WHERE i.table_name = name) AS rows_inserted,
       (SELECT count(*) FROM (FROM stored UNION ALL FROM inserted) a WHERE a.table_name = name) AS rows_after
FROM (VALUES ('wh_silver'), ('wh_daily'), ('wh_monthly_kpis'), ('wh_daily_kpis')) tables(name)
