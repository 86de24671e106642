SELECT city_code, round_even(round(COLUMNS('avg_') * 10, 8), 0) / 10, DATE '2025-03-06' AS run_date
FROM (SELECT city_code, temp_min AS avg_temp_min, temp_max AS avg_temp_max, precip_mm AS avg_precip_mm FROM enriched_days)
