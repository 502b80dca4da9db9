-- uses: finite_batch
SELECT datetime, location_id, pollutant_id, count(id) AS n_stored, count(seq) AS n_batch,
       count(DISTINCT (value, min_val, max_val, sd)) AS n_versions,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM (FROM aqi UNION ALL BY NAME FROM finite_batch)
WHERE datetime IS NOT NULL AND location_id IS NOT NULL AND pollutant_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
