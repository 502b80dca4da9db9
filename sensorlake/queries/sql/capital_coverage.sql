-- uses: catalogue, capital_boxes, nearby_stations
SELECT country, c.capital,
       CASE WHEN min_lon IS NULL THEN 'skipped' WHEN n IS NULL THEN 'not_found' ELSE 'found' END
           AS status,
       min_lon, min_lat, max_lon, max_lat,
       coalesce(n, 0) AS n_stations, least(coalesce(n, 0), 10) AS n_saved
FROM catalogue
LEFT JOIN capitals c ON c.country_name = country
LEFT JOIN capital_boxes USING (country)
LEFT JOIN (SELECT country, count(*) AS n FROM nearby_stations GROUP BY 1) USING (country)
