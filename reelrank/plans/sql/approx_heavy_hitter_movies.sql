-- approx_heavy_hitter_movies: DuckDB statement of the job's result over the tables as views.
SELECT movie_id, count(*) AS votes_est FROM ratings WHERE rating IS NOT NULL
GROUP BY movie_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM ratings WHERE rating IS NOT NULL)
