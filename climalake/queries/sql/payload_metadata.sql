SELECT file_id, position, run_folder, city_code,
       (payload ->> '$.latitude')::DOUBLE AS latitude, (payload ->> '$.longitude')::DOUBLE AS longitude,
       (payload ->> '$.elevation')::DOUBLE AS elevation, payload ->> '$.timezone' AS timezone,
       (payload ->> '$.utc_offset_seconds')::INTEGER AS utc_offset_seconds,
       payload ->> '$.daily_units.temperature_2m_max' AS temp_unit,
       payload ->> '$.daily_units.precipitation_sum' AS precip_unit,
       coalesce(array_to_string(list_sort([name FOR name IN json_keys(payload) IF name NOT IN (
           'latitude', 'longitude', 'generationtime_ms', 'utc_offset_seconds', 'timezone', 'timezone_abbreviation',
           'elevation', 'daily_units', 'daily', '_city_code', '_start_date', '_end_date'
       )]), ','), '') AS unknown_fields
FROM raw_payloads
