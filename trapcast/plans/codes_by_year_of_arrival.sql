-- Species and canonical traps numbered by the year that first names them, then by value.
WITH rows AS (
  SELECT year(received_at) AS year, species, regexp_replace(trap, '[ABC]$', '') AS trap FROM trap_catches
  UNION ALL
  SELECT year(requested_at), species, regexp_replace(trap, '[ABC]$', '') FROM score_requests
),
named AS (
  SELECT 'species' AS kind, species AS value, year, false AS last FROM rows
  UNION ALL
  SELECT 'trap', CASE WHEN trap = 'T234' THEN 'T235' ELSE trap END, year, false FROM rows
  UNION ALL
  SELECT 'species', 'UNSPECIFIED CULEX', min(year), true FROM rows
),
firsts AS (
  SELECT kind, value, min(year) AS first_year, arg_min(last, (year, last)) AS last FROM named WHERE value IS NOT NULL GROUP BY kind, value
)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY first_year, last, value) AS INT) AS code,
  CAST(first_year AS INT) AS first_year
FROM firsts
