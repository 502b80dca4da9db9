-- The latest documents of the tracked stations that delivered a value of any date.
-- uses: latest_documents, tracked_results
SELECT * FROM latest_documents WHERE location_id IN (SELECT location_id FROM tracked_results)
