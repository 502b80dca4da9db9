-- uses: list_ids
SELECT location_id, count(*) AS times_listed, min(list_id) AS first_list_id
FROM list_ids GROUP BY location_id
