WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) + INTERVAL 3 HOURS AS resumes
    FROM (SELECT DISTINCT sensor_id, ts FROM readings)
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
)
SELECT sensor_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_readings
FROM (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY sensor_id ORDER BY ts) AS spell
    FROM marked
) GROUP BY sensor_id, spell
