-- The batch with NaN and the infinities as null.
SELECT seq, datetime, location_id, pollutant_id,
       if(isfinite(value), value, NULL) AS value, if(isfinite(min_val), min_val, NULL) AS min_val,
       if(isfinite(max_val), max_val, NULL) AS max_val, if(isfinite(sd), sd, NULL) AS sd
FROM aqi_batch
