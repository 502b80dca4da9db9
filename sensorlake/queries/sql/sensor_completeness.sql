SELECT location_id, pollutant_id, n_sensors, first_date, last_date, coalesce(dates, 0) AS n_days,
       dates / ((SELECT max(datetime)::DATE FROM aqi) - first_date + 1) AS completeness,
       ((SELECT max(datetime)::DATE FROM aqi) - last_date)::INT AS days_behind
FROM (SELECT location_id, pollutant_id, count(*) AS n_sensors FROM sensors GROUP BY ALL)
LEFT JOIN (
    SELECT location_id, pollutant_id, min(datetime)::DATE AS first_date,
           max(datetime)::DATE AS last_date, count(DISTINCT datetime::DATE) AS dates
    FROM aqi GROUP BY ALL
) USING (location_id, pollutant_id)
