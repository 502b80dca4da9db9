-- uses: described_facts
SELECT country_id, country,
       CASE WHEN value < 12 THEN 'Good' WHEN value < 35.5 THEN 'Moderate'
            WHEN value < 55.5 THEN 'Unhealthy for Sensitive Groups'
            WHEN value < 150.5 THEN 'Unhealthy' WHEN value < 250.5 THEN 'Very Unhealthy'
            WHEN value IS NOT NULL THEN 'Hazardous' END AS severity,
       count(*) AS n_facts, count(*) / sum(count(*)) OVER (PARTITION BY country_id) AS share
FROM described_facts WHERE pollutant = 'pm25' AND value >= 0
GROUP BY 1, 2, 3
