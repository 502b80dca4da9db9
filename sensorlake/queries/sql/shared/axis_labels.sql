-- The label of each pollutant name.
SELECT name AS pollutant, display_name || ' (' || units || ')' AS label FROM pollutants
QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1
