-- uses: chartable_means, pm25_snapshots
SELECT datetime, country, pm25, place AS position FROM pm25_snapshots
WHERE as_of = (SELECT max(datetime) FROM chartable_means)
