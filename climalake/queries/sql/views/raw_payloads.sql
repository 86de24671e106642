WITH documents AS (
    SELECT file_id, run_folder, json_extract(if(json_valid(content), content, '{}'), '$.data[*]') AS data
    FROM raw_files
)
SELECT *, payload ->> '$._city_code' AS city_code,
       (payload -> '$.daily.time')::VARCHAR[] AS days,
       (payload -> '$.daily.temperature_2m_max')::DOUBLE[] AS highs,
       (payload -> '$.daily.temperature_2m_min')::DOUBLE[] AS lows,
       (payload -> '$.daily.precipitation_sum')::DOUBLE[] AS rains,
       [coalesce(n, 0) FOR n IN [len(days), len(highs), len(lows), len(rains)]] AS lengths
FROM (SELECT file_id, run_folder, generate_subscripts(data, 1) AS position, unnest(data) AS payload FROM documents)
