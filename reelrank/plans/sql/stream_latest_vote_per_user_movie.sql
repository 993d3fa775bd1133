-- stream_latest_vote_per_user_movie: DuckDB statement of the job's result over the tables as views.
SELECT user_id, movie_id, rating, ts FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
  ORDER BY ts IS NOT NULL DESC, ts DESC, rating IS NOT NULL DESC, rating DESC) = 1
