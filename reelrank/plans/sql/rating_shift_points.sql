-- rating_shift_points: DuckDB statement of the job's result over the tables as views.
WITH moments AS (
  SELECT movie_id, ts, count(*) AS n, sum(rating) AS s
  FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY movie_id, ts
),
sides AS (
  SELECT movie_id, ts, sum(n) OVER earlier AS n1, sum(s) OVER earlier AS s1, sum(n) OVER later AS n2, sum(s) OVER later AS s2
  FROM moments
  WINDOW earlier AS (PARTITION BY movie_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         later AS (PARTITION BY movie_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
-- The squares of the votes are the same for every split, so the larger this is, the smaller the differences.
gains AS (SELECT *, s1 * s1 / n1 + s2 * s2 / n2 AS gain FROM sides WHERE n1 IS NOT NULL),
near AS (SELECT *, max(gain) OVER (PARTITION BY movie_id) AS best FROM gains)
SELECT movie_id, ts AS shift_at, CAST(n1 AS BIGINT) AS votes_before, CAST(n2 AS BIGINT) AS votes_after,
  s1 / n1 AS rating_before, s2 / n2 AS rating_after
FROM near WHERE gain >= best - 0.000001
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY ts) = 1
