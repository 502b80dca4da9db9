-- The chartable means of the countries selected in the explorer.
-- uses: chartable_means
SELECT * FROM chartable_means WHERE country IN ('Varnesia', 'Kédrovia', 'Ny''Harrow', 'Sul Tavera')
