-- Each catalogue response, with whether it is readable and its results.
SELECT *,
       CASE WHEN readable THEN from_json(body, '{"results": [{"name": "VARCHAR"}]}').results
       END AS results
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
    FROM country_payloads
)
