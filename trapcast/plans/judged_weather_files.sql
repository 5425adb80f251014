-- Faults of each delivered weather file.
WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) *, CAST(try_strptime(reading_date, '%Y-%m-%d') AS DATE) AS day FROM weather_feed
),
cells AS (
  UNPIVOT (SELECT source_file, line_no, tmax, tmin, tavg, dew_point, wet_bulb, depart, result_speed, result_dir, avg_speed, stn_pressure, sea_level,
    CASE WHEN trim(precip_total) = 'T' THEN 'M' ELSE precip_total END AS precip_total FROM lines)
  ON COLUMNS(* EXCLUDE (source_file, line_no)) INTO NAME measure VALUE cell
),
unreadable AS (
  SELECT source_file, line_no FROM cells
  WHERE trim(cell) <> 'M' AND NOT regexp_full_match(trim(cell), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
  UNION
  SELECT source_file, line_no FROM lines WHERE day IS NULL
),
repeated AS (
  SELECT source_file, station_id, day FROM lines WHERE day IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
files AS (
  SELECT source_file, count(*) AS n_lines,
    (SELECT count(*) FROM unreadable u WHERE u.source_file = lines.source_file) AS n_unreadable,
    count(*) FILTER (station_id NOT IN (SELECT station_id FROM stations)) AS n_unknown_station,
    (SELECT count(*) FROM repeated r WHERE r.source_file = lines.source_file) AS n_repeated_keys
  FROM lines GROUP BY source_file
)
SELECT *, n_unreadable + n_unknown_station + n_repeated_keys = 0 AS accepted FROM files
