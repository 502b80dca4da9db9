-- uses: parsed_coordinates
SELECT * FROM parsed_coordinates
