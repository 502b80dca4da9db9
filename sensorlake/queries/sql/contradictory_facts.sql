SELECT datetime, location_id, pollutant_id, value, reason FROM (
    SELECT *, 'mean_outside_extremes' AS reason FROM aqi WHERE value < min_val OR value > max_val
    UNION ALL SELECT *, 'impossible_spread' FROM aqi WHERE sd < 0 OR sd > abs(max_val - min_val)
    UNION ALL SELECT *, 'pm25_above_pm10' FROM aqi fine
    WHERE pollutant_id = 2 AND EXISTS (
        SELECT 1 FROM aqi coarse
        WHERE coarse.location_id = fine.location_id AND coarse.datetime = fine.datetime
          AND coarse.pollutant_id = 1 AND coarse.value >= 0 AND coarse.value < fine.value)
)
