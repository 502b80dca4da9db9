-- All stations in each catalogue country's box, numbered by id.
-- uses: catalogue, capital_boxes, latest_documents
SELECT country, capital, location_id,
       (row_number() OVER (PARTITION BY country ORDER BY location_id))::INT AS position
FROM catalogue JOIN capital_boxes USING (country)
JOIN latest_documents
  ON try_cast(station.coordinates.longitude AS DECIMAL(18, 6)) BETWEEN min_lon AND max_lon
 AND try_cast(station.coordinates.latitude AS DECIMAL(18, 6)) BETWEEN min_lat AND max_lat
