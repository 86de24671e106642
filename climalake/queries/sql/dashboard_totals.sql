WITH banded AS (
    SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month_of_year,
           CASE WHEN latitude > 23.5 THEN 'north' WHEN latitude < -23.5 THEN 'south'
                WHEN latitude IS NULL THEN 'unlisted' ELSE 'tropics'
           END AS band
    FROM current_days LEFT JOIN city_positions USING (city_code)
)
SELECT band, year, month_of_year, count(DISTINCT city_code) AS n_cities, count(*) AS n_days, avg(temp_avg) AS mean_temp,
       max(temp_max) AS highest_max, min(temp_min) AS lowest_min, avg(precip_mm) AS mean_precip
FROM banded
GROUP BY ROLLUP (band), ROLLUP (year, month_of_year)
HAVING count(*) > 0
