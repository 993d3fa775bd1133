-- user_activity: DuckDB statement of the job's result over the tables as views.
SELECT user_id, count(*) AS row_count, count(rating) AS votes,
  count(DISTINCT movie_id) AS films, avg(rating) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
