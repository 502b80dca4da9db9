-- uses: loaded_results
SELECT * FROM loaded_results
UNION ALL
SELECT * EXCLUDE (id) FROM aqi ANTI JOIN loaded_results USING (datetime, location_id, pollutant_id)
