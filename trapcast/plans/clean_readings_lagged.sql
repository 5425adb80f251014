-- Lagged clean readings: current good lines, rows missing at a station copied from its
-- peer, then null cells filled from the peer's row on that date.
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
)
SELECT * FROM lagged
