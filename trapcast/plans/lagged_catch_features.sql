-- Lagged feature rows of trap catches: position, seven measures for each of the seven days
-- before sampling at the nearest station, species bits.
WITH lagged_typed AS (
  SELECT station_id, try_strptime(reading_date, '%Y-%m-%d')::DATE AS reading_date,
    received_at, source_file, line_no,
    CASE WHEN tmax IS NULL OR trim(tmax) = 'M' THEN NULL WHEN regexp_full_match(trim(tmax), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(tmax) AS DOUBLE) END AS tmax,
    CASE WHEN tmin IS NULL OR trim(tmin) = 'M' THEN NULL WHEN regexp_full_match(trim(tmin), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(tmin) AS DOUBLE) END AS tmin,
    CASE WHEN tavg IS NULL OR trim(tavg) = 'M' THEN NULL WHEN regexp_full_match(trim(tavg), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(tavg) AS DOUBLE) END AS tavg,
    CASE WHEN dew_point IS NULL OR trim(dew_point) = 'M' THEN NULL WHEN regexp_full_match(trim(dew_point), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(dew_point) AS DOUBLE) END AS dew_point,
    CASE WHEN wet_bulb IS NULL OR trim(wet_bulb) = 'M' THEN NULL WHEN regexp_full_match(trim(wet_bulb), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(wet_bulb) AS DOUBLE) END AS wet_bulb,
    CASE WHEN precip_total IS NULL OR trim(precip_total) = 'M' THEN NULL WHEN trim(precip_total) = 'T' THEN 0.001 WHEN regexp_full_match(trim(precip_total), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(precip_total) AS DOUBLE) END AS precip_total,
    CASE WHEN depart IS NULL OR trim(depart) = 'M' THEN NULL WHEN regexp_full_match(trim(depart), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(depart) AS DOUBLE) END AS depart,
    (try_strptime(reading_date, '%Y-%m-%d') IS NULL
      OR NOT (tmax IS NULL OR trim(tmax) = 'M' OR regexp_full_match(trim(tmax), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
      OR NOT (tmin IS NULL OR trim(tmin) = 'M' OR regexp_full_match(trim(tmin), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
      OR NOT (tavg IS NULL OR trim(tavg) = 'M' OR regexp_full_match(trim(tavg), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
      OR NOT (dew_point IS NULL OR trim(dew_point) = 'M' OR regexp_full_match(trim(dew_point), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
      OR NOT (wet_bulb IS NULL OR trim(wet_bulb) = 'M' OR regexp_full_match(trim(wet_bulb), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
      OR NOT (precip_total IS NULL OR trim(precip_total) = 'M' OR trim(precip_total) = 'T' OR regexp_full_match(trim(precip_total), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
      OR NOT (depart IS NULL OR trim(depart) = 'M' OR regexp_full_match(trim(depart), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) AS bad
  FROM weather_feed
  WHERE station_id IN (SELECT station_id FROM stations)
),
lagged_current AS (
  SELECT station_id, reading_date, tmax, tmin, tavg, dew_point, wet_bulb, precip_total, depart
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_id, reading_date
      ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM lagged_typed WHERE NOT bad)
  WHERE rn = 1
),
pairs AS (
  SELECT station_id, peer_station_id FROM stations WHERE peer_station_id IS NOT NULL
),
lagged_rows AS (
  SELECT *, FALSE AS from_peer FROM lagged_current
  UNION ALL
  SELECT p.station_id, c.reading_date, c.tmax, c.tmin, c.tavg, c.dew_point, c.wet_bulb,
    c.precip_total, c.depart, TRUE AS from_peer
  FROM lagged_current c JOIN pairs p ON p.peer_station_id = c.station_id
  WHERE NOT EXISTS (SELECT 1 FROM lagged_current o
                    WHERE o.station_id = p.station_id AND o.reading_date = c.reading_date)
),
lagged AS (
  SELECT a.station_id, a.reading_date,
    coalesce(a.tmax, q.tmax) AS tmax, coalesce(a.tmin, q.tmin) AS tmin,
    coalesce(a.tavg, q.tavg) AS tavg, coalesce(a.dew_point, q.dew_point) AS dew_point,
    coalesce(a.wet_bulb, q.wet_bulb) AS wet_bulb,
    coalesce(a.precip_total, q.precip_total) AS precip_total,
    coalesce(a.depart, q.depart) AS depart, a.from_peer
  FROM lagged_rows a
  LEFT JOIN pairs p ON p.station_id = a.station_id
  LEFT JOIN lagged_rows q ON q.station_id = p.peer_station_id AND q.reading_date = a.reading_date
),
positions AS (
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
catches AS (SELECT *, CASE species
      WHEN 'CULEX RESTUANS' THEN [1, 0, 0, 0, 0, 0]
      WHEN 'CULEX TERRITANS' THEN [0, 1, 0, 0, 0, 0]
      WHEN 'CULEX PIPIENS' THEN [0, 0, 1, 0, 0, 0]
      WHEN 'CULEX PIPIENS/RESTUANS' THEN [1, 0, 1, 0, 0, 0]
      WHEN 'CULEX ERRATICUS' THEN [0, 0, 0, 1, 0, 0]
      WHEN 'CULEX SALINARIUS' THEN [0, 0, 0, 0, 1, 0]
      WHEN 'CULEX TARSALIS' THEN [0, 0, 0, 0, 0, 1]
      WHEN 'UNSPECIFIED CULEX' THEN [0, 0, 1, 0, 0, 0]
      ELSE error('unknown species: ' || species) END AS bits FROM trap_catches)
SELECT c.sample_id, c.virus_present, c.latitude, c.longitude, n.station_id,
  r1.tmax AS tmax_m1,
  r1.tmin AS tmin_m1,
  r1.tavg AS tavg_m1,
  r1.dew_point AS dew_point_m1,
  r1.wet_bulb AS wet_bulb_m1,
  r1.precip_total AS precip_total_m1,
  r1.depart AS depart_m1,
  r2.tmax AS tmax_m2,
  r2.tmin AS tmin_m2,
  r2.tavg AS tavg_m2,
  r2.dew_point AS dew_point_m2,
  r2.wet_bulb AS wet_bulb_m2,
  r2.precip_total AS precip_total_m2,
  r2.depart AS depart_m2,
  r3.tmax AS tmax_m3,
  r3.tmin AS tmin_m3,
  r3.tavg AS tavg_m3,
  r3.dew_point AS dew_point_m3,
  r3.wet_bulb AS wet_bulb_m3,
  r3.precip_total AS precip_total_m3,
  r3.depart AS depart_m3,
  r4.tmax AS tmax_m4,
  r4.tmin AS tmin_m4,
  r4.tavg AS tavg_m4,
  r4.dew_point AS dew_point_m4,
  r4.wet_bulb AS wet_bulb_m4,
  r4.precip_total AS precip_total_m4,
  r4.depart AS depart_m4,
  r5.tmax AS tmax_m5,
  r5.tmin AS tmin_m5,
  r5.tavg AS tavg_m5,
  r5.dew_point AS dew_point_m5,
  r5.wet_bulb AS wet_bulb_m5,
  r5.precip_total AS precip_total_m5,
  r5.depart AS depart_m5,
  r6.tmax AS tmax_m6,
  r6.tmin AS tmin_m6,
  r6.tavg AS tavg_m6,
  r6.dew_point AS dew_point_m6,
  r6.wet_bulb AS wet_bulb_m6,
  r6.precip_total AS precip_total_m6,
  r6.depart AS depart_m6,
  r7.tmax AS tmax_m7,
  r7.tmin AS tmin_m7,
  r7.tavg AS tavg_m7,
  r7.dew_point AS dew_point_m7,
  r7.wet_bulb AS wet_bulb_m7,
  r7.precip_total AS precip_total_m7,
  r7.depart AS depart_m7,
  CAST(c.bits[1] AS DOUBLE) AS sp_restuans, CAST(c.bits[2] AS DOUBLE) AS sp_territans, CAST(c.bits[3] AS DOUBLE) AS sp_pipiens, CAST(c.bits[4] AS DOUBLE) AS sp_erraticus, CAST(c.bits[5] AS DOUBLE) AS sp_salinarius, CAST(c.bits[6] AS DOUBLE) AS sp_tarsalis
FROM catches c
LEFT JOIN nearest n ON n.latitude = c.latitude AND n.longitude = c.longitude
LEFT JOIN lagged r1 ON r1.station_id = n.station_id AND r1.reading_date = CAST(c.sample_date AS DATE) - 1
LEFT JOIN lagged r2 ON r2.station_id = n.station_id AND r2.reading_date = CAST(c.sample_date AS DATE) - 2
LEFT JOIN lagged r3 ON r3.station_id = n.station_id AND r3.reading_date = CAST(c.sample_date AS DATE) - 3
LEFT JOIN lagged r4 ON r4.station_id = n.station_id AND r4.reading_date = CAST(c.sample_date AS DATE) - 4
LEFT JOIN lagged r5 ON r5.station_id = n.station_id AND r5.reading_date = CAST(c.sample_date AS DATE) - 5
LEFT JOIN lagged r6 ON r6.station_id = n.station_id AND r6.reading_date = CAST(c.sample_date AS DATE) - 6
LEFT JOIN lagged r7 ON r7.station_id = n.station_id AND r7.reading_date = CAST(c.sample_date AS DATE) - 7
