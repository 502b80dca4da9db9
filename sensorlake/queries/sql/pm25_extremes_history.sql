-- uses: pm25_headlines
SELECT * FROM pm25_headlines
