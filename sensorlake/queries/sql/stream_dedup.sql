-- uses: finite_batch
SELECT * FROM finite_batch
WHERE datetime IS NOT NULL AND location_id IS NOT NULL AND pollutant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY datetime, location_id, pollutant_id ORDER BY seq) = 1
