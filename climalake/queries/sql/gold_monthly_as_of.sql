WITH months AS (
    SELECT cutoff, city_code, strftime(date, '%Y-%m') AS month, count(*) AS n_rows,
           avg(temp_min) AS avg_temp_min, avg(temp_max) AS avg_temp_max, avg(temp_avg) AS avg_temp_avg,
           coalesce(fsum(precip_mm), 0) AS total_precip
    FROM silver_rows
    JOIN (VALUES (DATE '2025-02-01'), (DATE '2025-02-15'), (DATE '2025-03-01')) audited(cutoff) ON run_folder <= cutoff
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT cutoff AS run_date, city_code, month, n_rows, round_even(round(COLUMNS('avg_|total_') * 10, 8), 0) / 10
FROM months
