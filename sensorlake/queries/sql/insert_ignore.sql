-- uses: usable_batch
SELECT * EXCLUDE (id) FROM aqi
UNION ALL
SELECT * EXCLUDE (seq) FROM usable_batch ANTI JOIN aqi USING (datetime, location_id, pollutant_id)
QUALIFY row_number() OVER (PARTITION BY datetime, location_id, pollutant_id ORDER BY seq) = 1
