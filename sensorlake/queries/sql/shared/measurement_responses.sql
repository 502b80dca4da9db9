-- Each measurement response, with whether it is readable and its results.
SELECT *, CASE WHEN readable THEN from_json(body, '{"results": [{
        "value": "DOUBLE",
        "parameter": {"id": "BIGINT"},
        "period": {"datetime_to": {"local": "VARCHAR"}, "datetimeTo": {"local": "VARCHAR"}},
        "summary": {"min": "DOUBLE", "max": "DOUBLE", "sd": "DOUBLE"}
    }]}').results END AS results
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
    FROM measurement_payloads
)
