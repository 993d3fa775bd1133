-- shown_rating_history: DuckDB statement of the job's result over the tables as views.
WITH days AS (
  SELECT movie_id, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(rating) AS s
  FROM vote_arrivals WHERE rating IS NOT NULL GROUP BY ALL
),
levels AS (
  SELECT movie_id, day, sum(n) OVER w AS votes, round_even(sum(s) OVER w / sum(n) OVER w * 100000, 0) / 100000 AS mean
  FROM days WINDOW w AS (PARTITION BY movie_id ORDER BY day)
),
shown AS (SELECT movie_id, day, votes, round_even(CAST(CAST(mean AS FLOAT) AS DOUBLE) * 10, 0) / 10 AS rating FROM levels),
starts AS (
  SELECT *, lag(rating) OVER (PARTITION BY movie_id ORDER BY day) IS DISTINCT FROM rating AS starts FROM shown
),
periods AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY movie_id ORDER BY day) AS period FROM starts)
SELECT movie_id, min(day) AS from_day,
  CAST(lead(min(day)) OVER (PARTITION BY movie_id ORDER BY period) - 1 AS DATE) AS to_day,
  any_value(rating) AS rating, CAST(max(votes) AS BIGINT) AS votes
FROM periods GROUP BY movie_id, period
