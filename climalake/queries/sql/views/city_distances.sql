SELECT a.city_code, b.city_code AS neighbour_code,
       round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))))::BIGINT AS distance_m
FROM city_positions a
JOIN city_positions b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
