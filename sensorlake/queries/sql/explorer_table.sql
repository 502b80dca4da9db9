-- uses: selected_means
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY country, datetime) AS position
    FROM (SELECT DISTINCT datetime, country FROM selected_means)
), cells AS (
    SELECT *, unnest((SELECT list(DISTINCT pollutant) FROM selected_means)) AS pollutant FROM lines
)
SELECT datetime, country, pollutant, avg_value, position
FROM cells LEFT JOIN selected_means USING (datetime, country, pollutant)
