-- uses: selected_means, axis_labels
SELECT *, (SELECT label FROM axis_labels WHERE pollutant = 'pm25') AS label,
       CASE WHEN value < 12 THEN 'Good' WHEN value < 35.5 THEN 'Moderate'
            WHEN value < 55.5 THEN 'Unhealthy for Sensitive Groups'
            WHEN value < 150.5 THEN 'Unhealthy' WHEN value < 250.5 THEN 'Very Unhealthy'
            WHEN value IS NOT NULL THEN 'Hazardous' END AS severity
FROM (
    SELECT datetime, country, max(avg_value) FILTER (pollutant = 'pm25') AS value
    FROM selected_means GROUP BY ALL
) WHERE country IN (SELECT country FROM selected_means WHERE pollutant = 'pm25')
