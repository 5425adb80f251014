-- Score requests with a feed line of their nearest station that arrived after the request, on any of the seven days before.
WITH nearest AS (
  SELECT id, sample_date, requested_at, station_id FROM (
    SELECT r.id, CAST(r.sample_date AS DATE) AS sample_date, r.requested_at, s.station_id,
      row_number() OVER (PARTITION BY r.id ORDER BY
        (r.latitude - s.latitude) * (r.latitude - s.latitude) + (r.longitude - s.longitude) * (r.longitude - s.longitude),
        s.station_id) AS rn
    FROM score_requests r CROSS JOIN stations s
    WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL)
  WHERE rn = 1
),
feed AS (
  SELECT station_id, CAST(try_strptime(reading_date, '%Y-%m-%d') AS DATE) AS day, received_at FROM weather_feed
)
SELECT n.id, n.station_id, CAST(count(DISTINCT f.day) AS INT) AS n_stale_days, max(f.received_at) AS last_received
FROM nearest n JOIN feed f ON f.station_id = n.station_id AND f.day BETWEEN n.sample_date - 7 AND n.sample_date - 1
  AND f.received_at > n.requested_at
GROUP BY n.id, n.station_id
