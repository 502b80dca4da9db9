-- Every result of every measurement response, with its wall-clock time.
-- uses: measurement_responses
SELECT seq, position::INT AS position, sensor_id,
       CASE WHEN stamp LIKE '0000%' THEN NULL
            WHEN regexp_full_match(
                stamp,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(left(stamp, 16) || if(stamp[17] = ':', stamp[17:19], ':00') AS TIMESTAMP)
            WHEN regexp_full_match(left(stamp, 10), '\d{4}-\d\d-\d\d')
            THEN try_cast(left(stamp, 10) AS TIMESTAMP)
       END AS datetime,
       location_id, result.parameter.id AS pollutant_id, result.value AS value,
       result.summary.min AS min_val, result.summary.max AS max_val, result.summary.sd AS sd
FROM (
    SELECT *, coalesce(result.period.datetime_to.local, result.period.datetimeTo.local) AS stamp
    FROM (
        SELECT seq, sensor_id, location_id, unnest(results) AS result,
               generate_subscripts(results, 1) AS position
        FROM measurement_responses
    )
)
