-- uses: merged_facts
SELECT datetime, c.country_name AS country, p.name AS pollutant,
       round((sum(micro) // count(*))::DECIMAL(30) * 0.000001, 2)::DOUBLE AS avg_value,
       count(*) AS n_facts
FROM (SELECT *, (value::DECIMAL(30, 6) * 1000000)::HUGEINT AS micro FROM merged_facts) f
JOIN locations l ON l.id = f.location_id
JOIN countries c ON c.id = l.country_id
JOIN pollutants p ON p.id = f.pollutant_id
GROUP BY ALL
