-- stream_late_votes: DuckDB statement of the job's result over the tables as views.
WITH placed AS (
  SELECT arrival_id, user_id, movie_id, ts, arrived_at, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM vote_arrivals WHERE ts IS NOT NULL
),
numbered AS (
  SELECT day, arrived_at, row_number() OVER (PARTITION BY day ORDER BY arrived_at) AS k, count(*) OVER (PARTITION BY day) AS n FROM placed
),
usual AS (SELECT day, min(arrived_at) AS usual_arrival FROM numbered WHERE 2 * k >= n GROUP BY day)
SELECT arrival_id, user_id, movie_id, ts, arrived_at, usual_arrival
FROM placed JOIN usual USING (day) WHERE arrived_at > usual_arrival + INTERVAL 168 HOUR
