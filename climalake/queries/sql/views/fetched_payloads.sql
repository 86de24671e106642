SELECT l.location_id, l.city_code, a.response_id, a.payload
FROM locations l
LEFT JOIN judged_answers a
       ON a.location_id = l.location_id AND a.fault IS NULL
      AND a.start_date = DATE '2025-02-09' AND a.end_date = DATE '2025-03-10'
QUALIFY row_number() OVER (PARTITION BY l.location_id ORDER BY a.attempt, a.response_id) = 1
