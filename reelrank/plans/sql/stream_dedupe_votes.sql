-- stream_dedupe_votes: DuckDB statement of the job's result over the tables as views.
SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
