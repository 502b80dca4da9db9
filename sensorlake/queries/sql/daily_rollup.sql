-- uses: dated_readings
SELECT sensor_id, datetime, location_id, pollutant_id,
       sum(micro) / (count(*) * 1e6) AS value, min(value) AS min_val, max(value) AS max_val,
       stddev_samp(value) AS sd, count(*) AS n_readings
FROM dated_readings GROUP BY ALL
