-- uses: chartable_means
SELECT datetime, country,
       max(avg_value) FILTER (pollutant = 'co') AS co,
       max(avg_value) FILTER (pollutant = 'no2') AS no2,
       max(avg_value) FILTER (pollutant = 'o3') AS o3,
       max(avg_value) FILTER (pollutant = 'pm10') AS pm10,
       max(avg_value) FILTER (pollutant = 'pm25') AS pm25,
       max(avg_value) FILTER (pollutant = 'so2') AS so2
FROM chartable_means GROUP BY datetime, country
