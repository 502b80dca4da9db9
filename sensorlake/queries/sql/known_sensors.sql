-- uses: listed_sensors, latest_documents
SELECT sensor_id, l.location_id, l.pollutant_id,
       CASE WHEN s.id IS NULL THEN 'new'
            WHEN s.location_id = l.location_id AND s.pollutant_id = l.pollutant_id THEN 'known'
            ELSE 'changed' END AS status
FROM listed_sensors l LEFT JOIN sensors s ON s.id = sensor_id
WHERE sensor_id IS NOT NULL AND seq IN (SELECT seq FROM latest_documents)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY seq DESC, position DESC) = 1
