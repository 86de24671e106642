SELECT city_code, date, n_rows, round_even(round(COLUMNS('temp_|precip_') * 10, 8), 0) / 10 FROM day_values
