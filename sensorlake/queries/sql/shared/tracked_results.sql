-- The results with a value from sensors that their tracked station's latest document lists.
-- uses: daily_results, latest_documents, listed_sensors, list_ids
SELECT * FROM daily_results r
WHERE value >= 0
  AND location_id IN (SELECT location_id FROM list_ids)
  AND EXISTS (
      SELECT 1 FROM listed_sensors s JOIN latest_documents USING (seq)
      WHERE s.asked_id = r.location_id AND s.sensor_id = r.sensor_id)
