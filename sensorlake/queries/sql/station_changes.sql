-- uses: station_documents
WITH fetches AS (
    SELECT location_id, seq, fetched_at,
           {'latitude': station.coordinates.latitude, 'longitude': station.coordinates.longitude,
            'country_id': station.country.id, 'locality': station.locality} AS details,
           row_number() OVER (PARTITION BY location_id ORDER BY seq) AS place,
           count(*) OVER (PARTITION BY location_id) AS places
    FROM station_documents
), starts AS (
    SELECT * FROM fetches
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY location_id ORDER BY seq)
)
SELECT location_id, (row_number() OVER history)::INT AS version, details.*,
       fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to,
       coalesce(lead(place) OVER history, places + 1) - place AS n_fetches
FROM starts WINDOW history AS (PARTITION BY location_id ORDER BY seq)
