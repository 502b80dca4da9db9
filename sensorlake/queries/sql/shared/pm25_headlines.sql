-- Both ends of every snapshot.
-- uses: pm25_snapshots
SELECT as_of, 'lowest' AS side, place AS position, country, pm25
FROM pm25_snapshots WHERE place <= 3
UNION ALL
SELECT as_of, 'highest', (row_number() OVER (PARTITION BY as_of ORDER BY place))::INT, country, pm25
FROM pm25_snapshots WHERE place > places - 3
