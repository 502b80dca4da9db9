-- Every entry of the station lists that is an id.
SELECT list_id, regexp_extract(entry, '\d+')::BIGINT AS location_id
FROM (SELECT list_id, unnest(string_split(line, ',')) AS entry FROM station_lists)
WHERE regexp_full_match(entry, '\s*\d{1,18}\s*')
