SELECT DISTINCT *,
       CASE WHEN status IS NULL THEN 'timeout'
            WHEN status >= 400 THEN 'http_error'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(payload, '$.daily.time') IS DISTINCT FROM 'ARRAY' THEN 'no_days'
       END AS fault
FROM (SELECT *, if(json_valid(body), body, NULL) AS payload FROM api_responses WHERE attempt <= 4)
