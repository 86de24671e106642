WITH kinds AS (
    SELECT city_code, year(date)::INTEGER AS year, if(precip_mm >= 1, 'wet', 'dry') AS kind, date
    FROM current_days
    WHERE precip_mm IS NOT NULL
), spells AS (
    SELECT city_code, year, kind, min(date) AS first_day, max(date) AS last_day, count(*) AS days
    FROM (SELECT *, date - row_number() OVER (PARTITION BY city_code, kind ORDER BY date)::INTEGER AS spell FROM kinds)
    GROUP BY city_code, year, kind, spell
)
SELECT city_code, year, kind, count(*) AS n_spells, sum(days)::BIGINT AS n_days, max(days) AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS start_date,
       first(last_day ORDER BY days DESC, first_day) AS end_date
FROM spells
GROUP BY ALL
