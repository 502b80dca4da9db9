-- uses: country_means
SELECT datetime, country, pollutant, avg_value, least(avg_value, cap) AS capped_value,
       coalesce(avg_value > cap, false) AS was_capped
FROM country_means
LEFT JOIN (
    VALUES ('pm25', 500), ('pm10', 500), ('o3', 400), ('co', 20000), ('no2', 250), ('so2', 300)
) AS cutoffs (pollutant, cap) USING (pollutant)
