-- uses: daily_results
SELECT sensor_id, datetime,
       (row_number() OVER (PARTITION BY sensor_id ORDER BY datetime))::INT AS position, value,
       greatest(count(*) OVER (PARTITION BY sensor_id) - 365, 0) AS n_cut
FROM (
    SELECT sensor_id, datetime, value FROM daily_results WHERE datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, datetime ORDER BY seq DESC, position DESC) = 1
) QUALIFY position <= 365
