-- The facts whose station, country and pollutant are stored.
-- uses: located_facts
SELECT f.*, p.name AS pollutant, p.units, p.display_name
FROM located_facts f JOIN pollutants p ON p.id = f.pollutant_id
