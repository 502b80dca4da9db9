-- uses: upserted_locations
SELECT * FROM upserted_locations
