-- Each station's latest document.
-- uses: station_documents
SELECT * FROM station_documents
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY seq DESC) = 1
