-- uses: batch_faults
SELECT seq, count(reason) = 0 AS accepted,
       coalesce(string_agg(reason, ',' ORDER BY reason), '') AS reasons
FROM aqi_batch LEFT JOIN batch_faults USING (seq) GROUP BY seq
