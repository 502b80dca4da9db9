-- uses: located_facts
SELECT (row_number() OVER (ORDER BY country NULLS FIRST, datetime, location_id))::INT AS position,
       country, datetime, location_id, value, min_val, max_val, sd
FROM located_facts WHERE pollutant_id = 2 AND value > 0 QUALIFY position <= 50
