WITH RECURSIVE passes AS (
    SELECT city_code, month(date)::INTEGER AS month_of_year, count(*) AS n_values, 0::BIGINT AS rounds,
           list(temp_max) AS kept
    FROM current_days
    WHERE temp_max IS NOT NULL
    GROUP BY 1, 2
    UNION ALL
    SELECT city_code, month_of_year, n_values, rounds + 1, inliers
    FROM (
        SELECT *, [v FOR v IN kept IF abs(v - centre) - 3 * spread <= 1e-9] AS inliers
        FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS spread FROM passes WHERE len(kept) > 1)
    )
    WHERE len(inliers) < len(kept)
)
SELECT city_code, month_of_year, n_values, len(kept) AS n_kept, rounds,
       list_avg(kept) AS mean_max, list_stddev_samp(kept) AS sd_max
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY city_code, month_of_year)
