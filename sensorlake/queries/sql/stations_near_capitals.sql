-- uses: nearby_stations
SELECT country, capital, location_id FROM nearby_stations
