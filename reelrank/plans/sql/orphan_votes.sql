-- orphan_votes: DuckDB statement of the job's result over the tables as views.
SELECT movie_id, count(*) AS votes, count(DISTINCT user_id) AS voters
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
