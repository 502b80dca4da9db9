-- The batch rows that a load accepts.
-- uses: finite_batch
SELECT * FROM finite_batch
WHERE datetime IS NOT NULL AND value IS NOT NULL AND min_val IS NOT NULL AND max_val IS NOT NULL
  AND location_id IN (SELECT id FROM locations) AND pollutant_id IN (SELECT id FROM pollutants)
