WITH months AS (
    SELECT country_id, pollutant_id, date_trunc('month', datetime)::DATE AS month_start,
           count(*) AS n_facts, avg(value) AS avg_value
    FROM aqi JOIN locations l ON l.id = location_id WHERE value >= 0 GROUP BY ALL
)
SELECT m.*, a.avg_value AS month_before, b.avg_value AS year_before
FROM months m
LEFT JOIN months a ON (a.country_id, a.pollutant_id) = (m.country_id, m.pollutant_id)
                  AND a.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months b ON (b.country_id, b.pollutant_id) = (m.country_id, m.pollutant_id)
                  AND b.month_start = m.month_start - INTERVAL 12 MONTHS
