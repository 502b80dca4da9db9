WITH trimmed AS (
    SELECT *, coalesce(regexp_replace(gdp_per_capita, '^[\t-\r ]+|[\t-\r ]+$', '', 'g'), '') AS text
    FROM country_indicators
), written AS (
    SELECT country_id AS id, nullif(try_cast(text AS DOUBLE), 'nan') AS gdp_per_capita, region
    FROM trimmed
    WHERE country_id BETWEEN 0 AND 65535 AND coalesce(length(region), 0) <= 30
      AND (lower(text) IN ('', 'nan')
           OR regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(text AS DOUBLE)))
    QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY seq DESC) = 1
)
SELECT id, country_name, written.gdp_per_capita, written.region
FROM written LEFT JOIN countries USING (id)
UNION ALL SELECT * FROM countries ANTI JOIN written USING (id)
