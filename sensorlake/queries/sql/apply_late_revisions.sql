-- uses: standing_batch
SELECT datetime, location_id, pollutant_id,
       CASE WHEN datetime::DATE < latest THEN 'too_late'
            WHEN datetime::DATE > DATE '2025-04-07' THEN 'too_early'
            WHEN a.id IS NULL THEN 'inserted'
            WHEN a.value = b.value AND a.min_val = b.min_val AND a.max_val = b.max_val
                 AND a.sd IS NOT DISTINCT FROM b.sd THEN 'unchanged'
            ELSE 'revised' END AS outcome,
       b.value AS batch_value, a.value AS old_value,
       if(outcome IN ('inserted', 'revised'), b.value, a.value) AS new_value
FROM (SELECT *, (SELECT max(datetime)::DATE FROM aqi) AS latest FROM standing_batch) b
LEFT JOIN aqi a USING (datetime, location_id, pollutant_id)
