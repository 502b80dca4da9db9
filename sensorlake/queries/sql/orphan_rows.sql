WITH children AS (
    SELECT 'aqi' AS child_table, location_id, pollutant_id FROM aqi
    UNION ALL SELECT 'aqi_batch', location_id, pollutant_id FROM aqi_batch
    UNION ALL SELECT 'sensors', location_id, pollutant_id FROM sensors
)
SELECT *, count(*) AS n_rows FROM (
    SELECT child_table, 'location_id' AS child_column, location_id AS missing_id FROM children
    WHERE location_id NOT IN (SELECT id FROM locations)
    UNION ALL SELECT child_table, 'pollutant_id', pollutant_id FROM children
    WHERE pollutant_id NOT IN (SELECT id FROM pollutants)
    UNION ALL SELECT 'locations', 'country_id', country_id FROM locations
    WHERE country_id NOT IN (SELECT id FROM countries)
) WHERE missing_id IS NOT NULL GROUP BY ALL
