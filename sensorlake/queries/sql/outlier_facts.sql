WITH exact AS (
    SELECT *, value::DECIMAL(30, 6)::DECIMAL(34, 8) AS rounded FROM aqi
    QUALIFY count(*) OVER (PARTITION BY location_id, pollutant_id) >= 10
), centred AS (
    SELECT *, median(rounded) OVER (PARTITION BY location_id, pollutant_id) AS middle FROM exact
), spread AS (
    SELECT *, median(abs(rounded - middle)) OVER (PARTITION BY location_id, pollutant_id) AS usual
    FROM centred
)
SELECT datetime, location_id, pollutant_id, value,
       middle::DOUBLE AS median_value, usual::DOUBLE AS mad
FROM spread WHERE usual > 0 AND abs(rounded - middle) > 10 * usual
