-- uses: country_responses, location_responses, measurement_responses
SELECT feed, fetched_at::DATE AS fetch_date,
       CASE WHEN body IS NULL THEN 'failed' WHEN NOT readable THEN 'corrupt'
            WHEN n > 0 THEN 'ok' ELSE 'empty' END AS status,
       count(*) AS n_payloads, coalesce(sum(n), 0)::BIGINT AS n_results
FROM (
    SELECT 'country' AS feed, fetched_at, body, readable, len(results) AS n FROM country_responses
    UNION ALL SELECT 'location', fetched_at, body, readable, len(results) FROM location_responses
    UNION ALL
    SELECT 'measurement', fetched_at, body, readable, len(results) FROM measurement_responses
) GROUP BY ALL
