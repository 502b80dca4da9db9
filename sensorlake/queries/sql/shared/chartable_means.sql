-- The country means that the dashboard shows.
-- uses: country_means
SELECT * FROM country_means WHERE avg_value >= 0 AND country IS NOT NULL AND pollutant IS NOT NULL
