-- The complete readings with a finite value, and the midnight that ends their date.
SELECT *, (ts::DATE + 1)::TIMESTAMP AS datetime, (value::DECIMAL(30, 6) * 1000000)::HUGEINT AS micro
FROM (
    SELECT * FROM readings
    WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL AND pollutant_id IS NOT NULL
      AND ts IS NOT NULL AND isfinite(value)
)
