-- Same-day clean readings: the latest good line per known station and day, five measures.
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
)
SELECT * FROM same_day_current
