-- The last usable batch row of each key.
-- uses: usable_batch
SELECT * EXCLUDE (seq) FROM usable_batch
QUALIFY row_number() OVER (PARTITION BY datetime, location_id, pollutant_id ORDER BY seq DESC) = 1
