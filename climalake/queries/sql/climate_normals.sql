SELECT city_code, month(date)::INTEGER AS month_of_year, count(*) AS n_days, count(DISTINCT year(date)) AS n_years,
       avg(temp_max) AS mean_max, avg(temp_min) AS mean_min, avg(precip_mm) AS mean_precip,
       stddev_samp(temp_max) AS sd_max, quantile_cont(temp_max, 0.1) AS p10_max,
       quantile_cont(temp_max, 0.5) AS median_max, quantile_cont(temp_max, 0.9) AS p90_max
FROM current_days
GROUP BY ALL
