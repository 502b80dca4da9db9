WITH RECURSIVE fit AS (
    SELECT 1 AS pass, country_id, datetime, location_id, value,
           avg(value) OVER (PARTITION BY country_id, datetime) AS level
    FROM aqi JOIN locations l ON l.id = location_id
    WHERE pollutant_id = 2 AND value > 0 AND value < 300
    UNION ALL
    SELECT pass + 1, country_id, datetime, location_id, value,
           avg(value - shift) OVER (PARTITION BY country_id, datetime)
    FROM (
        SELECT *, avg(value - level) OVER (PARTITION BY location_id) AS shift
        FROM fit WHERE pass < 10
    )
)
SELECT country_id, datetime, count(*) AS n_stations, avg(value) AS raw_mean,
       min(level) AS adjusted_mean
FROM fit WHERE pass = 10 GROUP BY ALL
