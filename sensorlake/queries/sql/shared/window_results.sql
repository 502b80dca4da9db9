-- The tracked results that lie in the daily load's window.
-- uses: tracked_results
SELECT * FROM tracked_results
WHERE datetime::DATE <= DATE '2025-04-07'
  AND coalesce(datetime::DATE >= (SELECT max(datetime)::DATE FROM aqi), true)
