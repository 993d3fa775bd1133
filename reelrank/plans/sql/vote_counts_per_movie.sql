-- vote_counts_per_movie: DuckDB statement of the job's result over the tables as views.
SELECT movie_id, count(*) AS row_count, count(rating) AS votes,
  count(DISTINCT user_id) AS voters, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY movie_id
