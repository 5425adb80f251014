-- Per station: distinct canonical traps, catch rows and positives nearest to it.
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
),
canon AS (
  SELECT *, CASE WHEN regexp_replace(trap, '[ABC]$', '') = 'T234' THEN 'T235'
                 ELSE regexp_replace(trap, '[ABC]$', '') END AS canonical
  FROM trap_catches WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT n.station_id, count(DISTINCT c.canonical) AS n_traps, count(*) AS n_rows,
  CAST(sum(c.virus_present) AS BIGINT) AS positives
FROM canon c JOIN nearest n ON n.latitude = c.latitude AND n.longitude = c.longitude
GROUP BY n.station_id
