-- uses: capital_boxes, parsed_coordinates
SELECT country, capital, datetime, count(*) AS n_stations,
       round((sum(micro) // count(*))::DECIMAL(30) * 0.000001, 2)::DOUBLE AS avg_pm25
FROM capital_boxes
JOIN parsed_coordinates
  ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
JOIN (SELECT *, (value::DECIMAL(30, 6) * 1000000)::HUGEINT AS micro FROM aqi) USING (location_id)
WHERE pollutant_id = 2 AND value >= 0
GROUP BY ALL
