SELECT location_id, pollutant_id, datetime::DATE + 1 AS gap_start, following - 1 AS gap_end,
       (following - datetime::DATE - 1)::INT AS n_days
FROM (
    SELECT *, lead(datetime::DATE) OVER (
        PARTITION BY location_id, pollutant_id ORDER BY datetime) AS following
    FROM aqi
) WHERE n_days > 0
