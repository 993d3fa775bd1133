-- load_staging_tables: DuckDB statement of the job's result over the tables as views.
WITH means AS (
  SELECT movie_id, count(rating) AS votes,
         round_even(avg(rating) * 100000, 0) / 100000 AS rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
)
SELECT movie_id, rating FROM means
