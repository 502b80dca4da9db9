-- uses: list_ids, location_responses, listed_sensors, measurement_responses
WITH attempts AS (
    SELECT location_id, seq, coalesce(len(results), 0) AS n_results FROM location_responses
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY seq DESC) = 1
), answers AS (
    SELECT location_id AS asked_id, sensor_id, results FROM measurement_responses
    QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id ORDER BY seq DESC) = 1
), failures AS (
    SELECT seq, count(DISTINCT sensor_id) AS n
    FROM listed_sensors LEFT JOIN answers USING (asked_id, sensor_id)
    WHERE results IS NULL GROUP BY seq
)
SELECT location_id,
       CASE WHEN seq IS NULL THEN 'never_fetched' WHEN n_results = 0 THEN 'station_failed'
            WHEN n > 0 THEN 'sensor_failed' END AS reason,
       coalesce(n, 0) AS n_failed_sensors
FROM (SELECT DISTINCT location_id FROM list_ids)
LEFT JOIN attempts USING (location_id) LEFT JOIN failures USING (seq)
WHERE reason IS NOT NULL
