SELECT location_id, sensor_id, ts, value,
       CASE WHEN value < 12 THEN 'Good' WHEN value < 35.5 THEN 'Moderate'
            WHEN value < 55.5 THEN 'Unhealthy for Sensitive Groups'
            WHEN value < 150.5 THEN 'Unhealthy' WHEN value < 250.5 THEN 'Very Unhealthy'
            WHEN value IS NOT NULL THEN 'Hazardous' END AS severity
FROM readings
WHERE pollutant_id = 2 AND location_id IS NOT NULL AND ts IS NOT NULL
  AND isfinite(value) AND value >= 0
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY ts DESC, seq DESC) = 1
