-- votes_per_year: DuckDB statement of the job's result over the tables as views.
SELECT CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS row_count, count(rating) AS votes,
  count(DISTINCT user_id) AS voters, avg(rating) AS mean_rating
FROM ratings GROUP BY 1
