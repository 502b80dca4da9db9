-- The stations after the metadata load.
-- uses: delivering_documents, upserted_countries
WITH written AS (
    SELECT station.id AS id,
           rtrim(rtrim(station.coordinates.latitude::DECIMAL(38, 6)::VARCHAR, '0'), '.')
               AS latitude,
           rtrim(rtrim(station.coordinates.longitude::DECIMAL(38, 6)::VARCHAR, '0'), '.')
               AS longitude,
           station.country.id AS country_id, station.locality AS locality
    FROM delivering_documents
    WHERE station.id BETWEEN 0 AND 4294967295 AND coalesce(length(locality), 0) <= 50
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND country_id BETWEEN 0 AND 65535
      AND station.country.id IN (SELECT id FROM upserted_countries)
    QUALIFY row_number() OVER (PARTITION BY station.id ORDER BY seq DESC) = 1
)
SELECT * FROM written UNION ALL SELECT * FROM locations ANTI JOIN written USING (id)
