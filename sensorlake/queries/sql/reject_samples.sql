-- uses: batch_faults
SELECT reason, (row_number() OVER (PARTITION BY reason ORDER BY seq))::INT AS position,
       count(*) OVER (PARTITION BY reason) AS n_rejected, seq, datetime, location_id, pollutant_id
FROM batch_faults QUALIFY position <= 5
