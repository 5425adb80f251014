-- Same-day feature rows of trap catches: pool size, species bits, same-day readings at the
-- nearest station.
WITH same_day_typed AS (
  SELECT station_id, try_strptime(reading_date, '%Y-%m-%d')::DATE AS reading_date,
    received_at, source_file, line_no,
    CASE WHEN tmax IS NULL OR tmax = 'M' THEN NULL WHEN regexp_full_match(trim(tmax), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(tmax) AS DOUBLE) END AS tmax,
    CASE WHEN tmin IS NULL OR tmin = 'M' THEN NULL WHEN regexp_full_match(trim(tmin), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(tmin) AS DOUBLE) END AS tmin,
    CASE WHEN depart IS NULL OR depart = 'M' THEN NULL WHEN regexp_full_match(trim(depart), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(depart) AS DOUBLE) END AS depart,
    CASE WHEN dew_point IS NULL OR dew_point = 'M' THEN NULL WHEN regexp_full_match(trim(dew_point), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(dew_point) AS DOUBLE) END AS dew_point,
    CASE WHEN stn_pressure IS NULL OR stn_pressure = 'M' THEN NULL WHEN regexp_full_match(trim(stn_pressure), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(stn_pressure) AS DOUBLE) END AS stn_pressure,
    (try_strptime(reading_date, '%Y-%m-%d') IS NULL
      OR NOT (tmax IS NULL OR tmax = 'M' OR regexp_full_match(trim(tmax), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
      OR NOT (tmin IS NULL OR tmin = 'M' OR regexp_full_match(trim(tmin), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
      OR NOT (depart IS NULL OR depart = 'M' OR regexp_full_match(trim(depart), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
      OR NOT (dew_point IS NULL OR dew_point = 'M' OR regexp_full_match(trim(dew_point), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
      OR NOT (stn_pressure IS NULL OR stn_pressure = 'M' OR regexp_full_match(trim(stn_pressure), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) AS bad
  FROM weather_feed
  WHERE station_id IN (SELECT station_id FROM stations)
),
same_day_current AS (
  SELECT station_id, reading_date, tmax, tmin, depart, dew_point, stn_pressure
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_id, reading_date
      ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM same_day_typed WHERE NOT bad)
  WHERE rn = 1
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
SELECT c.sample_id, c.virus_present, CAST(c.num_mosquitos AS DOUBLE) AS num_mosquitos, CAST(c.bits[1] AS DOUBLE) AS sp_restuans, CAST(c.bits[2] AS DOUBLE) AS sp_territans, CAST(c.bits[3] AS DOUBLE) AS sp_pipiens, CAST(c.bits[4] AS DOUBLE) AS sp_erraticus, CAST(c.bits[5] AS DOUBLE) AS sp_salinarius, CAST(c.bits[6] AS DOUBLE) AS sp_tarsalis,
  n.station_id, r.tmax, r.tmin, r.depart, r.dew_point, r.stn_pressure
FROM catches c
LEFT JOIN nearest n ON n.latitude = c.latitude AND n.longitude = c.longitude
LEFT JOIN same_day_current r ON r.station_id = n.station_id AND r.reading_date = CAST(c.sample_date AS DATE)
