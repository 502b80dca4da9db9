SELECT DISTINCT p.id AS pollutant_id, p.name, p.display_name, p.units
FROM pollutants p
JOIN sensors s ON s.pollutant_id = p.id
JOIN locations l ON l.id = s.location_id
JOIN countries c ON c.id = l.country_id
WHERE c.country_name = 'Varnesia'
