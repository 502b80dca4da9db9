-- uses: daily_results
SELECT * FROM daily_results WHERE value >= 0
