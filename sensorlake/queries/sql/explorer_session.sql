-- uses: selected_means, axis_labels
WITH cells AS (
    SELECT datetime, country, pollutant, avg_value AS value,
           count(avg_value) OVER (PARTITION BY country, pollutant) > 0 AS charted
    FROM (SELECT DISTINCT datetime, country FROM selected_means)
    CROSS JOIN (SELECT DISTINCT pollutant FROM selected_means)
    LEFT JOIN selected_means USING (datetime, country, pollutant)
), axes AS (
    SELECT pollutant,
           min(datetime) - to_days(if(min(datetime) = max(datetime), 7, 0)) AS min_date,
           max(datetime) + to_days(if(min(datetime) = max(datetime), 7, 0)) AS max_date,
           1.15::DOUBLE * max(value) FILTER (datetime BETWEEN '2025-03-01' AND '2025-03-31') AS peak
    FROM cells WHERE charted GROUP BY ALL
)
SELECT * FROM cells JOIN axis_labels USING (pollutant) JOIN axes USING (pollutant)
