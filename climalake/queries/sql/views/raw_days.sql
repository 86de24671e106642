SELECT file_id, position, i, run_folder AS run_date, city_code,
       if(regexp_full_match(days[i], '\d{4}-\d{2}-\d{2}'), try_cast(days[i] AS DATE), NULL) AS date,
       highs[i] AS temp_max, lows[i] AS temp_min, rains[i] AS precip_mm,
       (highs[i] + lows[i]) / 2 AS temp_avg, highs[i] - lows[i] AS temp_range
FROM (SELECT *, unnest(generate_series(1, list_min(lengths))) AS i FROM raw_payloads)
