-- uses: daily_results
SELECT datetime, location_id, pollutant_id, count(*) AS n_sensors,
       arg_max(sensor_id, seq) AS winner_sensor_id, arg_max(value, seq) AS winner_value,
       min(value) AS lowest_value, max(value) AS highest_value
FROM (
    SELECT * FROM daily_results
    WHERE value >= 0 AND datetime IS NOT NULL AND pollutant_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY datetime, location_id, pollutant_id, sensor_id
        ORDER BY seq DESC, position DESC) = 1
) GROUP BY ALL HAVING count(*) > 1
