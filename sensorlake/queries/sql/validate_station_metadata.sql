-- uses: station_documents, listed_sensors
SELECT seq, location_id, position, verdict[1] AS field, verdict[2] AS reason
FROM (
    SELECT seq, location_id, 0 AS position, unnest([
        ['id', CASE WHEN station.id IS NULL THEN 'missing'
                    WHEN station.id NOT BETWEEN 0 AND 4294967295 THEN 'out_of_range' END],
        ['country.id', CASE WHEN station.country.id IS NULL THEN 'missing'
                            WHEN station.country.id NOT BETWEEN 0 AND 65535
                            THEN 'out_of_range' END],
        ['coordinates.latitude', if(station.coordinates.latitude IS NULL, 'missing', NULL)],
        ['coordinates.longitude', if(station.coordinates.longitude IS NULL, 'missing', NULL)],
        ['locality', if(length(station.locality) > 50, 'too_long', NULL)],
        ['country.name', if(length(station.country.name) > 50, 'too_long', NULL)]
    ]) AS verdict FROM station_documents
    UNION ALL
    SELECT seq, asked_id, position, unnest([
        ['sensors.id', CASE WHEN sensor_id IS NULL THEN 'missing'
                            WHEN sensor_id NOT BETWEEN 0 AND 4294967295 THEN 'out_of_range' END],
        ['sensors.parameter.id',
            CASE WHEN pollutant_id IS NULL THEN 'missing'
                 WHEN pollutant_id NOT BETWEEN 0 AND 4294967295 THEN 'out_of_range' END],
        ['sensors.parameter.name', if(length(name) > 30, 'too_long', NULL)],
        ['sensors.parameter.units', if(length(units) > 10, 'too_long', NULL)],
        ['sensors.parameter.display_name', if(length(display_name) > 20, 'too_long', NULL)]
    ]) FROM listed_sensors
) WHERE verdict[2] IS NOT NULL
