-- stream_votes_per_day: DuckDB statement of the job's result over the tables as views.
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS row_count, count(rating) AS votes,
  avg(rating) AS mean_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1
