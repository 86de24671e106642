SELECT l.location_id, l.city_code, count(a.response_id) AS attempts,
       last(a.status ORDER BY a.attempt, a.response_id) AS status,
       coalesce(last(a.fault ORDER BY a.attempt, a.response_id), 'no_answer') AS fault
FROM locations l
LEFT JOIN judged_answers a
       ON a.location_id = l.location_id AND a.start_date = DATE '2025-02-10' AND a.end_date = DATE '2025-03-11'
GROUP BY ALL
HAVING count(a.fault) = count(a.response_id)
