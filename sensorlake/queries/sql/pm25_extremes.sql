-- uses: chartable_means, pm25_headlines
SELECT side, position, country, pm25, strftime(as_of, '%A, %B %d, %Y') AS date_label
FROM pm25_headlines WHERE as_of = (SELECT max(datetime) FROM chartable_means)
