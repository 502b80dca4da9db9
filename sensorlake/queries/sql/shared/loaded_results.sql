-- The results that the daily load writes, once their stations' metadata has been upserted.
-- uses: window_results, latest_documents, valid_parameters
WITH loaded AS (
    SELECT * FROM latest_documents WHERE location_id IN (SELECT location_id FROM window_results)
), country_ids AS (
    SELECT id FROM countries
    UNION SELECT station.country.id FROM loaded
    WHERE station.country.id BETWEEN 0 AND 65535 AND coalesce(length(station.country.name), 0) <= 50
), station_ids AS (
    SELECT id FROM locations
    UNION SELECT station.id FROM loaded
    WHERE station.id BETWEEN 0 AND 4294967295 AND coalesce(length(station.locality), 0) <= 50
      AND station.coordinates.latitude IS NOT NULL AND station.coordinates.longitude IS NOT NULL
      AND station.country.id BETWEEN 0 AND 65535 AND station.country.id IN (FROM country_ids)
), pollutant_ids AS (
    SELECT id FROM pollutants
    UNION SELECT pollutant_id FROM valid_parameters WHERE seq IN (SELECT seq FROM loaded)
)
SELECT datetime, location_id, pollutant_id, value, min_val, max_val, sd
FROM window_results
WHERE min_val IS NOT NULL AND max_val IS NOT NULL
  AND location_id IN (FROM station_ids) AND pollutant_id IN (FROM pollutant_ids)
QUALIFY row_number() OVER (
    PARTITION BY datetime, location_id, pollutant_id ORDER BY seq DESC, position DESC) = 1
