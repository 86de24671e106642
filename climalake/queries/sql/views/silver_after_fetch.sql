WITH arrays AS (
    SELECT city_code,
           (payload -> '$.daily.time')::VARCHAR[] AS days,
           (payload -> '$.daily.temperature_2m_max')::DOUBLE[] AS highs,
           (payload -> '$.daily.temperature_2m_min')::DOUBLE[] AS lows,
           (payload -> '$.daily.precipitation_sum')::DOUBLE[] AS rains,
           [coalesce(n, 0) FOR n IN [len(days), len(highs), len(lows), len(rains)]] AS lengths
    FROM fetched_payloads
), all_rows AS (
    SELECT city_code, if(regexp_full_match(days[i], '\d{4}-\d{2}-\d{2}'), try_cast(days[i] AS DATE), NULL) AS date,
           highs[i] AS temp_max, lows[i] AS temp_min, rains[i] AS precip_mm,
           (highs[i] + lows[i]) / 2 AS temp_avg, highs[i] - lows[i] AS temp_range
    FROM (SELECT *, unnest(generate_series(1, list_min(lengths))) AS i FROM arrays)
    UNION ALL BY NAME
    SELECT * FROM silver_rows WHERE run_folder != DATE '2025-03-11'
)
SELECT * FROM all_rows
WHERE city_code IS NOT NULL AND date IS NOT NULL AND (SELECT bool_and(response_id IS NOT NULL) FROM fetched_payloads)
