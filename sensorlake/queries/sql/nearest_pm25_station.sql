-- uses: parsed_coordinates
WITH stations AS (
    SELECT location_id, (longitude * 1000000)::BIGINT AS x, (latitude * 1000000)::BIGINT AS y,
           location_id IN (SELECT location_id FROM sensors WHERE pollutant_id = 2) AS is_donor
    FROM parsed_coordinates WHERE status = 'ok'
), closest AS (
    SELECT s.location_id, d.location_id AS donor_id,
           (s.x - d.x) * (s.x - d.x) + (s.y - d.y) * (s.y - d.y) AS squared
    FROM stations s JOIN stations d ON abs(s.x - d.x) <= 200000 AND abs(s.y - d.y) <= 200000
    WHERE d.is_donor AND NOT s.is_donor
    QUALIFY row_number() OVER (PARTITION BY s.location_id ORDER BY squared, donor_id) = 1
)
SELECT location_id, donor_id, sqrt(squared) / 1e6 AS distance
FROM stations LEFT JOIN closest USING (location_id) WHERE NOT is_donor
