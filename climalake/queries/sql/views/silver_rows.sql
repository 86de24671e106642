SELECT row_id, run_folder, run_date, city_code, date,
       CASE WHEN NOT isnan(COLUMNS('temp_|precip_')) THEN COLUMNS('temp_|precip_') END
FROM silver_history
