-- uses: described_facts
SELECT max(datetime) AS datetime, locality, pollutant,
       round((sum(micro) // count(*))::DECIMAL(30) * 0.000001, 3)::DOUBLE AS average_value,
       count(*) AS data_points
FROM described_facts
WHERE country = 'Varnesia' AND datetime >= (SELECT max(datetime) - INTERVAL 1 MONTH FROM aqi)
GROUP BY locality, pollutant
