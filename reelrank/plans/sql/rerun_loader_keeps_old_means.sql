-- rerun_loader_keeps_old_means: DuckDB statement of the job's result over the tables as views.
WITH old AS (
  SELECT movie_id, round_even(avg(rating) * 100000, 0) / 100000 AS rating FROM ratings
  WHERE rating IS NOT NULL AND ts < TIMESTAMPTZ '2016-01-01 00:00:00+00' GROUP BY movie_id
),
new AS (
  SELECT movie_id, round_even(avg(rating) * 100000, 0) / 100000 AS rating FROM ratings
  WHERE rating IS NOT NULL GROUP BY movie_id
)
SELECT movie_id, rating, true AS from_before FROM old
UNION ALL
SELECT movie_id, rating, false FROM new WHERE movie_id NOT IN (SELECT movie_id FROM old)
