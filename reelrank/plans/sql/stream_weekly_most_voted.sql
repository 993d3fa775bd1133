-- stream_weekly_most_voted: DuckDB statement of the job's result over the tables as views.
WITH w AS (
  SELECT CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week_start, movie_id, count(*) AS votes
  FROM ratings WHERE ts IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, movie_id, votes, sum(votes) OVER (PARTITION BY week_start) AS total_votes FROM w
QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY votes DESC, movie_id) = 1
