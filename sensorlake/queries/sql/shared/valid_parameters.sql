-- The listed sensors whose parameter fits the pollutants table.
-- uses: listed_sensors
SELECT * FROM listed_sensors
WHERE pollutant_id BETWEEN 0 AND 4294967295 AND coalesce(length(name), 0) <= 30
  AND coalesce(length(units), 0) <= 10 AND coalesce(length(display_name), 0) <= 20
