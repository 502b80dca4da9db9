-- The stored stations' coordinates as numbers.
SELECT id AS location_id,
       if(status = 'ok', try_cast(north AS DECIMAL(9, 6)), NULL) AS latitude,
       if(status = 'ok', try_cast(east AS DECIMAL(9, 6)), NULL) AS longitude, status
FROM (
    SELECT id, regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS north,
           regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS east,
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number,
           CASE WHEN NOT (regexp_full_match(north, number) AND regexp_full_match(east, number))
                THEN 'unparsable'
                WHEN abs(try_cast(north AS DOUBLE)) <= 90 AND abs(try_cast(east AS DOUBLE)) <= 180
                THEN 'ok' ELSE 'out_of_range' END AS status
    FROM locations
)
