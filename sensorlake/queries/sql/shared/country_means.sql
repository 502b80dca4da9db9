-- The exact mean per time, country and pollutant, rounded to 2 decimals.
-- uses: described_facts
SELECT datetime, country, pollutant,
       round((sum(micro) // count(*))::DECIMAL(30) * 0.000001, 2)::DOUBLE AS avg_value
FROM described_facts GROUP BY ALL
