SELECT country_id, pollutant_id, local_hour, avg(station_mean) AS avg_value,
       count(*) AS n_stations, sum(n)::BIGINT AS n_readings
FROM (
    SELECT location_id, pollutant_id, hour(ts)::INT AS local_hour,
           avg(value) AS station_mean, count(*) AS n
    FROM readings
    WHERE pollutant_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value) AND value >= 0
    GROUP BY ALL
) JOIN locations l ON l.id = location_id
GROUP BY ALL
