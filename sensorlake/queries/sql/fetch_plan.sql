-- uses: list_ids
WITH starts AS (
    SELECT location_id, s.id AS sensor_id, max(datetime)::DATE - 1 AS first_day
    FROM sensors s LEFT JOIN aqi USING (location_id, pollutant_id)
    WHERE location_id IN (SELECT location_id FROM list_ids)
    GROUP BY 1, 2
), wanted_days AS (
    SELECT *, unnest(range(DATE '2025-04-07' - first_day))::INT AS days_in FROM starts
)
SELECT location_id, sensor_id, days_in // 365 + 1 AS page,
       min(first_day + days_in) AS date_from, max(first_day + days_in) + 1 AS date_to
FROM wanted_days GROUP BY ALL
UNION ALL
SELECT location_id, sensor_id, 1, NULL, DATE '2025-04-07' FROM starts WHERE first_day IS NULL
