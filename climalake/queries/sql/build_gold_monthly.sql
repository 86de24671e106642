SELECT city_code, month, round_even(round(COLUMNS('avg_|total_') * 10, 8), 0) / 10, DATE '2025-03-06' AS run_date
FROM month_values
