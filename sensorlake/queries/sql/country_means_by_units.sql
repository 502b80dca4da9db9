-- uses: described_facts
SELECT datetime, country, pollutant, units,
       round((sum(micro) // count(*))::DECIMAL(30) * 0.000001, 2)::DOUBLE AS avg_value,
       count(*) AS n_facts
FROM described_facts GROUP BY ALL
