-- The facts whose station and country are stored; micro is the value in millionths.
SELECT a.*, (value::DECIMAL(30, 6) * 1000000)::HUGEINT AS micro, l.country_id, l.locality,
       c.country_name AS country, c.gdp_per_capita, c.region
FROM aqi a JOIN locations l ON l.id = a.location_id JOIN countries c ON c.id = l.country_id
