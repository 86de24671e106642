WITH golds AS (
    SELECT gold_run, city_code, strftime(date, '%Y-%m') AS month,
           avg(temp_min) AS avg_temp_min, avg(temp_max) AS avg_temp_max, avg(temp_avg) AS avg_temp_avg,
           coalesce(fsum(precip_mm), 0) AS total_precip
    FROM silver_rows JOIN (SELECT DISTINCT run_folder AS gold_run FROM silver_history) ON run_folder <= gold_run
    WHERE city_code IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT gold_run AS run_date, city_code, month, round_even(round(COLUMNS('avg_|total_') * 10, 8), 0) / 10
FROM golds
QUALIFY row_number() OVER (PARTITION BY city_code, month ORDER BY gold_run) = 1
