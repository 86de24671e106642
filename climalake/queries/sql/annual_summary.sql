SELECT city_code, year(date)::INTEGER AS year, count(*) AS n_days, avg(temp_avg) AS mean_temp,
       max(temp_max) AS highest_max, min(temp_min) AS lowest_min,
       count(*) FILTER (temp_min < 0) AS frost_days, count(*) FILTER (temp_max > 25) AS summer_days,
       count(*) FILTER (precip_mm >= 1) AS wet_days, coalesce(sum(precip_mm), 0) AS total_precip,
       sum(greatest(18 - temp_avg, 0)) AS heating_degree_days, sum(greatest(temp_avg - 18, 0)) AS cooling_degree_days
FROM current_days
GROUP BY ALL
