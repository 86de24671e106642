SELECT * FROM locations QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY location_id) = 1
