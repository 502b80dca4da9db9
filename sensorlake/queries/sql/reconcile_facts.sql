WITH settled AS (
    SELECT location_id, pollutant_id, ts, value AS raw FROM readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY seq DESC) = 1
)
SELECT datetime, location_id, pollutant_id, value, count(*) AS n_readings,
       count(DISTINCT (epoch_us(ts) - epoch_us(datetime - INTERVAL 1 DAY)) // 3600000000)::INT
           AS n_hours,
       sum((raw::DECIMAL(30, 6) * 1000000)::HUGEINT) / (count(*) * 1e6) AS raw_mean,
       count(*) FILTER (raw < min_val OR raw > max_val) AS n_outside
FROM aqi JOIN (FROM settled WHERE isfinite(raw)) USING (location_id, pollutant_id)
WHERE ts >= datetime - INTERVAL 1 DAY AND ts < datetime
GROUP BY ALL
