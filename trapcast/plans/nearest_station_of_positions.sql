-- Every distinct trap position of catches and requests with its nearest station.
WITH positions AS (
  SELECT DISTINCT latitude, longitude FROM (SELECT latitude, longitude FROM trap_catches UNION ALL SELECT latitude, longitude FROM score_requests)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
nearest AS (
  SELECT latitude, longitude, station_id, dist2 FROM (
    SELECT p.latitude, p.longitude, s.station_id,
      (p.latitude - s.latitude) * (p.latitude - s.latitude) + (p.longitude - s.longitude) * (p.longitude - s.longitude) AS dist2,
      row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY dist2, s.station_id) AS rn
    FROM positions p CROSS JOIN stations s)
  WHERE rn = 1
)
SELECT latitude, longitude, station_id, dist2 FROM nearest
