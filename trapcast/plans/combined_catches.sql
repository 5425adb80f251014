-- One record for each date, species and trap; repeated pools count once.
WITH pools AS (
  SELECT DISTINCT ON (sample_id) *, latitude IS NOT NULL AND longitude IS NOT NULL AS placed FROM trap_catches
)
SELECT CAST(sample_date AS DATE) AS sample_date, species, trap, count(*) AS n_pools,
  CAST(sum(num_mosquitos) AS BIGINT) AS num_mosquitos, CAST(max(virus_present) AS INT) AS virus_present,
  arg_min(latitude, sample_id) FILTER (placed) AS latitude, arg_min(longitude, sample_id) FILTER (placed) AS longitude
FROM pools GROUP BY 1, 2, 3
