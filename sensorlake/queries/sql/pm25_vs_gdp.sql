-- uses: described_facts
SELECT country, pollutant,
       round((sum(micro) // count(*))::DECIMAL(30) * 0.000001, 2)::DOUBLE AS avg_pm25,
       first(gdp_per_capita ORDER BY country_id) AS gdp_per_capita,
       first(region ORDER BY country_id) AS region
FROM described_facts WHERE pollutant = 'pm25' AND value < 300
GROUP BY country, pollutant HAVING avg_pm25 > 0
