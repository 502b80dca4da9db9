WITH settled AS (
    SELECT * FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY seq DESC) = 1
)
SELECT sensor_id, min(ts) AS started_at, max(ts) AS ended_at, value, count(*) AS n_readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts)
            - row_number() OVER (PARTITION BY sensor_id, value ORDER BY ts) AS run
    FROM settled WHERE isfinite(value)
) GROUP BY sensor_id, value, run HAVING count(*) >= 6
