-- uses: chartable_means, axis_labels
SELECT country, pollutant, (dense_rank() OVER (ORDER BY country))::INT AS country_position, label
FROM (SELECT DISTINCT country, pollutant FROM chartable_means) JOIN axis_labels USING (pollutant)
