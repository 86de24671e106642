WITH RECURSIVE heavy AS (
    SELECT row_number() OVER (ORDER BY date, city_code) AS id, city_code, date, precip_mm
    FROM current_days SEMI JOIN locations USING (city_code)
    WHERE precip_mm >= 20
), links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM (SELECT id, city_code, date + unnest([-1, 0, 1]) AS date FROM heavy) a
    JOIN city_distances d ON a.city_code = d.city_code AND d.distance_m <= 30000
    JOIN heavy b ON b.city_code = d.neighbour_code AND b.date = a.date
), reached AS (
    SELECT id, id AS origin FROM heavy ANTI JOIN links ON source = id AND target < id
    UNION
    SELECT target, origin FROM reached JOIN links ON source = id
)
SELECT min(date) AS start_date, arg_min(city_code, id) AS first_city, max(date) AS end_date,
       count(DISTINCT city_code) AS n_cities, count(*) AS n_city_days,
       sum(precip_mm) AS total_mm, max(precip_mm) AS peak_mm
FROM heavy JOIN (SELECT id, min(origin) AS event FROM reached GROUP BY id) USING (id)
GROUP BY event
