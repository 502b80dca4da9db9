-- uses: described_facts
SELECT datetime, location_id, pollutant_id, pollutant, value FROM described_facts
WHERE country = 'Varnesia' AND datetime = (SELECT max(datetime) FROM aqi)
