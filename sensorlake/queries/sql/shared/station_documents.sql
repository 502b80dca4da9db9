-- The first result of every station response that has one.
-- uses: location_responses
SELECT seq, location_id, fetched_at, results[1] AS station
FROM location_responses
WHERE len(results) > 0
