-- uses: country_means
SELECT * FROM country_means
