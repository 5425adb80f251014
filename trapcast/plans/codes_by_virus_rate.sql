-- Species and canonical traps numbered by falling share of positive catches.
WITH named AS (
  SELECT 'species' AS kind, species AS value, virus_present FROM trap_catches
  UNION ALL
  SELECT 'trap', CASE WHEN regexp_replace(trap, '[ABC]$', '') = 'T234' THEN 'T235' ELSE regexp_replace(trap, '[ABC]$', '') END,
    virus_present FROM trap_catches
),
rates AS (
  SELECT kind, value, sum(virus_present) / count(*) AS rate FROM named WHERE value IS NOT NULL GROUP BY kind, value
)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY rate DESC, value) AS INT) AS code, rate FROM rates
UNION ALL
SELECT 'species', 'UNSPECIFIED CULEX', CAST(count(*) + 1 AS INT), NULL FROM rates WHERE kind = 'species'
HAVING count(*) FILTER (value = 'UNSPECIFIED CULEX') = 0
