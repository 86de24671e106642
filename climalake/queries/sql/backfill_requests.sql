SELECT location_id, city_code, latitude, longitude,
       'temperature_2m_max,temperature_2m_min,precipitation_sum' AS daily, 'auto' AS timezone,
       (DATE '2025-03-11' - back)::VARCHAR AS start_date,
       (DATE '2025-03-11' - greatest(back - 179, 1))::VARCHAR AS end_date
FROM (SELECT *, unnest(range(1000, 0, -180))::INTEGER AS back FROM locations)
