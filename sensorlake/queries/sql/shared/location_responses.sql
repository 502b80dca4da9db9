-- Each station response, with whether it is readable and its results.
SELECT *, CASE WHEN readable THEN from_json(body, '{"results": [{
        "id": "BIGINT",
        "locality": "VARCHAR",
        "coordinates": {"latitude": "DOUBLE", "longitude": "DOUBLE"},
        "country": {"id": "BIGINT", "name": "VARCHAR"},
        "sensors": [{"id": "BIGINT", "parameter": {
            "id": "BIGINT", "name": "VARCHAR", "units": "VARCHAR",
            "display_name": "VARCHAR", "displayName": "VARCHAR"
        }}]
    }]}').results END AS results
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
    FROM location_payloads
)
