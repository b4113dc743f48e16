-- Geolocation entries whose address is present and occurs once.
SELECT * FROM ip_geolocation g
WHERE ip IS NOT NULL AND (SELECT count(*) FROM ip_geolocation h WHERE h.ip = g.ip) = 1
