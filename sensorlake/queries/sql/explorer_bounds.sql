-- uses: selected_means
SELECT min(datetime) - to_days(if(min(datetime) = max(datetime), 7, 0)) AS min_date,
       max(datetime) + to_days(if(min(datetime) = max(datetime), 7, 0)) AS max_date,
       1.15::DOUBLE * max(avg_value) FILTER (
           pollutant = 'pm25' AND datetime BETWEEN '2025-03-01' AND '2025-03-31') AS peak
FROM selected_means WHERE country IN (SELECT country FROM selected_means WHERE pollutant = 'pm25')
