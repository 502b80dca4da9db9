-- uses: station_documents
SELECT seq, station.id AS location_id, station.coordinates.latitude AS latitude,
       station.coordinates.longitude AS longitude, station.country.id AS country_id,
       station.country.name AS country_name, station.locality AS locality,
       coalesce(len(station.sensors), 0)::INT AS n_sensors
FROM station_documents
