WITH bad AS (
    SELECT location_id, datetime::DATE AS day, value,
           day - (dense_rank() OVER (PARTITION BY location_id ORDER BY day))::INT AS run
    FROM aqi WHERE pollutant_id = 2 AND value >= 35.5
)
SELECT location_id, min(day) AS start_date, max(day) AS end_date,
       count(DISTINCT day)::INT AS n_days, max(value) AS peak,
       CASE WHEN peak < 12 THEN 'Good' WHEN peak < 35.5 THEN 'Moderate'
            WHEN peak < 55.5 THEN 'Unhealthy for Sensitive Groups'
            WHEN peak < 150.5 THEN 'Unhealthy' WHEN peak < 250.5 THEN 'Very Unhealthy'
            WHEN peak IS NOT NULL THEN 'Hazardous' END AS severity
FROM bad GROUP BY location_id, run
