WITH settled AS (
    SELECT * FROM readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
      AND location_id IN (SELECT id FROM locations) AND pollutant_id IN (SELECT id FROM pollutants)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY seq DESC) = 1
), summaries AS (
    SELECT sensor_id, (ts::DATE + 1)::TIMESTAMP AS datetime, location_id, pollutant_id,
           sum(micro) / (count(*) * 1e6) AS value, min(value) AS min_val, max(value) AS max_val,
           stddev_samp(value) AS sd, max(seq) AS seq
    FROM (
        SELECT *, (value::DECIMAL(30, 6) * 1000000)::HUGEINT AS micro
        FROM settled WHERE isfinite(value)
    ) GROUP BY ALL
), written AS (
    SELECT * EXCLUDE (sensor_id, seq) FROM summaries WHERE value >= 0
    QUALIFY row_number() OVER (
        PARTITION BY datetime, location_id, pollutant_id ORDER BY seq DESC) = 1
)
SELECT * FROM written
UNION ALL
SELECT * EXCLUDE (id) FROM aqi ANTI JOIN written USING (datetime, location_id, pollutant_id)
