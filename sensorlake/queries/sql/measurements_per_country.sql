-- uses: located_facts
SELECT country_id, country, count(*) AS n_measurements,
       (row_number() OVER (ORDER BY country NULLS FIRST, country_id))::INT AS position
FROM located_facts GROUP BY country_id, country
