-- uses: parsed_coordinates
WITH RECURSIVE links AS (
    SELECT a.location_id AS a, b.location_id AS b
    FROM parsed_coordinates a JOIN parsed_coordinates b
      ON abs(a.latitude - b.latitude) <= 0.001 AND abs(a.longitude - b.longitude) <= 0.001
), reached AS (
    SELECT a, b FROM links
    UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS location_id, min(b) AS site_id, count(*) AS site_size FROM reached GROUP BY a
