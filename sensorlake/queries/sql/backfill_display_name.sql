-- uses: valid_parameters
WITH winners AS (
    SELECT pollutant_id AS id, name, units, display_name FROM valid_parameters
    QUALIFY row_number() OVER (PARTITION BY pollutant_id ORDER BY seq DESC, position DESC) = 1
)
SELECT id, p.name, p.units, w.display_name FROM pollutants p JOIN winners w USING (id)
UNION ALL FROM pollutants ANTI JOIN winners USING (id)
UNION ALL FROM winners ANTI JOIN pollutants USING (id)
