SELECT location_id, city_code, DATE '2025-02-09' AS start_date, DATE '2025-03-10' AS end_date, response_id,
       json_array_length(payload, '$.daily.time')::BIGINT AS n_days,
       bool_and(response_id IS NOT NULL) OVER () AS landed
FROM fetched_payloads
