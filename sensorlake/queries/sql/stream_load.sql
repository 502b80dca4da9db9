-- uses: daily_results, list_ids
WITH written AS (
    SELECT datetime, location_id, pollutant_id, value, min_val, max_val, sd FROM daily_results
    WHERE value >= 0 AND datetime IS NOT NULL AND min_val IS NOT NULL AND max_val IS NOT NULL
      AND location_id IN (SELECT location_id FROM list_ids)
      AND location_id IN (SELECT id FROM locations) AND pollutant_id IN (SELECT id FROM pollutants)
    QUALIFY row_number() OVER (
        PARTITION BY datetime, location_id, pollutant_id ORDER BY seq DESC, position DESC) = 1
)
SELECT * FROM written
UNION ALL
SELECT * EXCLUDE (id) FROM aqi ANTI JOIN written USING (datetime, location_id, pollutant_id)
