SELECT d.city_code, d.date, d.temp_max, count(o.temp_max) AS n_neighbours, median(o.temp_max) AS neighbour_median,
       round(d.temp_max - median(o.temp_max), 2) AS deviation
FROM current_days d
JOIN city_neighbours n USING (city_code)
JOIN current_days o ON o.city_code = n.neighbour_code AND o.date = d.date
GROUP BY d.city_code, d.date, d.temp_max
HAVING n_neighbours >= 2 AND abs(deviation) > 10
