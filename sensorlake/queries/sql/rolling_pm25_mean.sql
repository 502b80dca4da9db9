WITH series AS (SELECT * FROM aqi WHERE pollutant_id = 2 AND value >= 0)
SELECT f.location_id, f.datetime, f.value, count(*) AS n_facts, avg(w.value) AS week_mean
FROM series f JOIN series w
  ON w.location_id = f.location_id
 AND w.datetime > f.datetime - INTERVAL 7 DAYS AND w.datetime <= f.datetime
GROUP BY ALL
