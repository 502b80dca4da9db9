-- uses: described_facts
SELECT count(*) AS n_countries,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM (
    SELECT country_id, ln(gdp_per_capita) AS x,
           round((sum(micro) // count(*))::DECIMAL(30) * 0.000001, 2)::DOUBLE AS y
    FROM described_facts
    WHERE pollutant = 'pm25' AND value < 300 AND gdp_per_capita > 0 GROUP BY ALL
) WHERE y > 0
