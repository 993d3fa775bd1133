-- rating_restatements: DuckDB statement of the job's result over the tables as views.
WITH votes AS (
  SELECT movie_id, rating, ts AT TIME ZONE 'UTC' AS cast_at, arrived_at AT TIME ZONE 'UTC' AS arrived_at
  FROM vote_arrivals WHERE rating IS NOT NULL AND ts IS NOT NULL
),
months AS (
  SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH AS month_end
  FROM generate_series((SELECT date_trunc('month', min(cast_at)) FROM votes)::TIMESTAMP,
                       (SELECT max(greatest(cast_at, arrived_at)) FROM votes)::TIMESTAMP, INTERVAL 1 MONTH) AS g(m)
)
SELECT movie_id, month,
  count(*) FILTER (arrived_at < month_end) AS published_votes, count(*) AS settled_votes,
  round_even(avg(rating) FILTER (arrived_at < month_end) * 100000, 0) / 100000 AS published_rating,
  round_even(avg(rating) * 100000, 0) / 100000 AS settled_rating
FROM months JOIN votes ON cast_at < month_end
GROUP BY movie_id, month
HAVING published_votes <> settled_votes
