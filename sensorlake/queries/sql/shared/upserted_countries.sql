-- The countries after the metadata load.
-- uses: delivering_documents
WITH written AS (
    SELECT station.country.id AS id, station.country.name AS country_name FROM delivering_documents
    WHERE id BETWEEN 0 AND 65535 AND coalesce(length(country_name), 0) <= 50
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT id, written.country_name, gdp_per_capita, region FROM written LEFT JOIN countries USING (id)
UNION ALL SELECT * FROM countries ANTI JOIN written USING (id)
