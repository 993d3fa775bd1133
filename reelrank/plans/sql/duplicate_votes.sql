-- duplicate_votes: DuckDB statement of the job's result over the tables as views.
SELECT user_id, movie_id, count(*) AS row_count,
  count(*) - count(DISTINCT (rating, ts)) AS exact_repeats, count(DISTINCT rating) AS distinct_values
FROM ratings GROUP BY user_id, movie_id HAVING count(*) > 1
