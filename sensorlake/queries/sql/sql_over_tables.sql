-- uses: described_facts
SELECT datetime, location_id, pollutant_id, value, locality, country, region, display_name, units
FROM described_facts WHERE pollutant = 'pm25' AND value < 300
