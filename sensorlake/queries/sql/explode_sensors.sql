-- uses: listed_sensors
SELECT * EXCLUDE (asked_id) FROM listed_sensors
