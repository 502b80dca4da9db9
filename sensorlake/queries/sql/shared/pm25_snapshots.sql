-- The ordered PM2.5 snapshot as of every time that has a chartable mean.
-- uses: chartable_means
SELECT as_of, datetime, country, avg_value AS pm25,
       (row_number() OVER (PARTITION BY as_of ORDER BY avg_value, country, datetime))::INT AS place,
       (count(*) OVER (PARTITION BY as_of))::INT AS places
FROM (
    SELECT datetime AS as_of, count(*) FILTER (pollutant = 'pm25') AS reported
    FROM chartable_means GROUP BY 1
)
JOIN chartable_means ON datetime BETWEEN as_of - INTERVAL 24 HOURS AND as_of
WHERE pollutant = 'pm25' AND (datetime = as_of OR reported < 6)
