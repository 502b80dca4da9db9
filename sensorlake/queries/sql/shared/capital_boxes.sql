-- The box around each capital that has coordinates.
SELECT country_name AS country, capital,
       round(longitude - 0.2, 4)::DECIMAL(8, 4) AS min_lon,
       round(latitude - 0.2, 4)::DECIMAL(8, 4) AS min_lat,
       round(longitude + 0.2, 4)::DECIMAL(8, 4) AS max_lon,
       round(latitude + 0.2, 4)::DECIMAL(8, 4) AS max_lat
FROM capitals WHERE latitude IS NOT NULL AND longitude IS NOT NULL
