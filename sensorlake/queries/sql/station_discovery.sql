-- uses: nearby_stations
SELECT * FROM nearby_stations WHERE position <= 10
