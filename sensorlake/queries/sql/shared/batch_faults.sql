-- One row per batch row and constraint that it breaks.
-- uses: finite_batch
SELECT * FROM (
    SELECT seq, datetime, location_id, pollutant_id, unnest([
        if(datetime IS NULL, 'missing_datetime', NULL),
        if(value IS NULL, 'missing_value', NULL),
        if(min_val IS NULL, 'missing_min_val', NULL),
        if(max_val IS NULL, 'missing_max_val', NULL),
        CASE WHEN location_id IS NULL THEN 'missing_location_id'
             WHEN location_id NOT BETWEEN 0 AND 4294967295 THEN 'range_location_id'
             WHEN location_id NOT IN (SELECT id FROM locations) THEN 'unknown_location_id' END,
        CASE WHEN pollutant_id IS NULL THEN 'missing_pollutant_id'
             WHEN pollutant_id NOT BETWEEN 0 AND 4294967295 THEN 'range_pollutant_id'
             WHEN pollutant_id NOT IN (SELECT id FROM pollutants) THEN 'unknown_pollutant_id' END
    ]) AS reason
    FROM finite_batch
) WHERE reason IS NOT NULL
