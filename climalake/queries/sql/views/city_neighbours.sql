SELECT city_code, row_number() OVER (PARTITION BY city_code ORDER BY distance_m, neighbour_code)::INTEGER AS place,
       neighbour_code, distance_m
FROM city_distances
WHERE city_code != neighbour_code AND distance_m <= 50000
QUALIFY place <= 5
