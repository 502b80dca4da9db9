-- The facts after upserting the batch.
-- uses: standing_batch
SELECT * FROM standing_batch
UNION ALL
SELECT * EXCLUDE (id) FROM aqi ANTI JOIN standing_batch USING (datetime, location_id, pollutant_id)
