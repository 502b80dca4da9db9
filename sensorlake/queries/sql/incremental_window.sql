SELECT max(datetime) AS latest, max(datetime)::DATE - 1 AS date_from, DATE '2025-04-07' AS date_to
FROM aqi
