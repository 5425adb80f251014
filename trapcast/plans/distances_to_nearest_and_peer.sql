-- Distinct catch positions: squared distance to the nearest station and to that station's peer.
WITH positions AS (
  SELECT DISTINCT latitude, longitude FROM (SELECT latitude, longitude FROM trap_catches)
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
SELECT n.latitude, n.longitude, n.station_id, n.dist2, s.peer_station_id,
  (n.latitude - p.latitude) * (n.latitude - p.latitude) + (n.longitude - p.longitude) * (n.longitude - p.longitude) AS dist2_peer
FROM nearest n
JOIN stations s ON s.station_id = n.station_id
LEFT JOIN stations p ON p.station_id = s.peer_station_id
