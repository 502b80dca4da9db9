-- uses: tracked_results, latest_documents, valid_parameters
WITH due AS (
    SELECT * FROM tracked_results
    LEFT JOIN (SELECT location_id, pollutant_id, max(datetime)::DATE AS latest FROM aqi GROUP BY ALL)
        USING (location_id, pollutant_id)
    WHERE datetime::DATE <= DATE '2025-04-07' AND coalesce(datetime::DATE >= latest, true)
), loaded AS (
    SELECT * FROM latest_documents WHERE location_id IN (SELECT location_id FROM due)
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
), won AS (
    SELECT datetime, location_id, pollutant_id, value, min_val, max_val, sd
    FROM due
    WHERE min_val IS NOT NULL AND max_val IS NOT NULL
      AND location_id IN (FROM station_ids) AND pollutant_id IN (FROM pollutant_ids)
    QUALIFY row_number() OVER (
        PARTITION BY datetime, location_id, pollutant_id ORDER BY seq DESC, position DESC) = 1
)
SELECT won.*,
       CASE WHEN aqi.id IS NOT NULL THEN 'overwritten'
            WHEN won.datetime::DATE < (SELECT max(datetime)::DATE FROM aqi) THEN 'recovered'
            ELSE 'added' END AS outcome
FROM won LEFT JOIN aqi USING (datetime, location_id, pollutant_id)
UNION ALL
SELECT * EXCLUDE (id), 'untouched' FROM aqi ANTI JOIN won USING (datetime, location_id, pollutant_id)
