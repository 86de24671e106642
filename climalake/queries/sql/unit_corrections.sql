WITH converted AS (
    SELECT file_id, position, run_folder, d.city_code, date,
           temp_max AS sent_temp_max, temp_min AS sent_temp_min, precip_mm AS sent_precip_mm,
           if(units[1] = '°F', (d.temp_max - 32) / 1.8, d.temp_max) AS temp_max,
           if(units[2] = '°F', (d.temp_min - 32) / 1.8, d.temp_min) AS temp_min,
           if(units[3] = 'inch', d.precip_mm * 25.4, d.precip_mm) AS precip_mm
    FROM raw_days d
    JOIN (
        SELECT *,
               payload -> '$.daily_units' ->> ['temperature_2m_max', 'temperature_2m_min', 'precipitation_sum'] AS units
        FROM raw_payloads
    ) USING (file_id, position)
    WHERE list_has_any(units, ['°F', 'inch'])
)
SELECT * EXCLUDE (temp_max, temp_min, precip_mm), round_even(round(COLUMNS('^temp_|^precip_') * 10, 8), 0) / 10
FROM converted
