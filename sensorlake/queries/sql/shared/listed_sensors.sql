-- Every sensor of every document; asked_id is the station that the request named.
-- uses: station_documents
SELECT seq, position::INT AS position, sensor.id AS sensor_id, station.id AS location_id,
       sensor.parameter.id AS pollutant_id, sensor.parameter.name AS name,
       sensor.parameter.units AS units,
       coalesce(sensor.parameter.display_name, sensor.parameter.displayName) AS display_name,
       asked_id
FROM (
    SELECT seq, location_id AS asked_id, station, unnest(station.sensors) AS sensor,
           generate_subscripts(station.sensors, 1) AS position
    FROM station_documents
)
