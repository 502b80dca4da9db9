-- The country names of the latest catalogue that has any results.
-- uses: country_responses
SELECT DISTINCT entry.name AS country
FROM (
    SELECT unnest(results) AS entry FROM country_responses
    WHERE seq = (SELECT max(seq) FROM country_responses WHERE len(results) > 0)
) WHERE entry.name IS NOT NULL
