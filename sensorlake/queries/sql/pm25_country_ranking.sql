-- uses: located_facts
SELECT *, (row_number() OVER (ORDER BY avg_pm25 DESC, country_id))::INT AS position
FROM (
    SELECT country_id, country,
           round((sum(micro) // count(*))::DECIMAL(30) * 0.000001, 2)::DOUBLE AS avg_pm25,
           count(*) AS n_measurements
    FROM located_facts WHERE pollutant_id = 2 GROUP BY ALL
) WHERE avg_pm25 > 0
