SELECT city_code, date, round_even(round(COLUMNS('temp_|precip_|avg_') * 10, 8), 0) / 10, DATE '2025-03-06' AS run_date
FROM enriched_days
