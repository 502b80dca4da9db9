-- uses: delivering_documents, upserted_countries, upserted_locations, valid_parameters
WITH written_pollutants AS (
    SELECT pollutant_id AS id, name, units, display_name FROM valid_parameters
    WHERE seq IN (SELECT seq FROM delivering_documents)
    QUALIFY row_number() OVER (PARTITION BY pollutant_id ORDER BY seq DESC, position DESC) = 1
), all_pollutants AS (
    FROM written_pollutants UNION ALL FROM pollutants ANTI JOIN written_pollutants USING (id)
), written_sensors AS (
    SELECT sensor_id AS id, pollutant_id, location_id FROM listed_sensors
    WHERE seq IN (SELECT seq FROM delivering_documents) AND sensor_id BETWEEN 0 AND 4294967295
      AND pollutant_id IN (SELECT id FROM all_pollutants)
      AND location_id IN (SELECT id FROM upserted_locations)
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY seq DESC, position DESC) = 1
)
SELECT s.id AS sensor_id, location_id, locality, country_id, country_name, gdp_per_capita, region,
       pollutant_id, name AS pollutant, units, display_name
FROM (FROM written_sensors UNION ALL FROM sensors ANTI JOIN written_sensors USING (id)) s
LEFT JOIN upserted_locations l ON l.id = location_id
LEFT JOIN upserted_countries c ON c.id = country_id
LEFT JOIN all_pollutants p ON p.id = pollutant_id
