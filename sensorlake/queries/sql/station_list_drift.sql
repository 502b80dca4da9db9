-- uses: nearby_stations, list_ids
SELECT location_id, if(count(*) = 2, 'keep', min(status)) AS status
FROM (
    SELECT location_id, 'add' AS status FROM nearby_stations WHERE position <= 10
    UNION SELECT location_id, 'drop' FROM list_ids
) GROUP BY location_id
