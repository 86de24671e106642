WITH months AS (
    SELECT city_code, strftime(date, '%Y-%m') AS month, avg(temp_avg) AS temperature
    FROM current_days
    GROUP BY ALL
    HAVING count(temp_avg) >= 20
), anomalies AS (
    SELECT *, temperature - avg(temperature) OVER usual AS departure
    FROM months
    WINDOW usual AS (PARTITION BY city_code, right(month, 2))
    QUALIFY count(*) OVER usual >= 2
), cells AS (
    SELECT month, least(floor(latitude / 5), 17) * 5 + 2.5 AS centre, floor(longitude / 5),
           count(*) AS cities, avg(departure) AS departure
    FROM anomalies JOIN city_positions USING (city_code)
    GROUP BY ALL
)
SELECT month, sum(cities)::BIGINT AS n_cities, count(*) AS n_cells,
       sum(departure * cos(radians(centre))) / sum(cos(radians(centre))) AS anomaly
FROM cells
GROUP BY month
