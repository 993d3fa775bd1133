-- rated_movies: DuckDB statement of the job's result over the tables as views.
WITH first_films AS (
  SELECT movie_id, title, genres, pos FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pos) = 1
),
means AS (
  SELECT movie_id, count(rating) AS votes,
         round_even(avg(rating) * 100000, 0) / 100000 AS rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
)
SELECT f.movie_id, f.title, f.genres, m.votes, m.rating FROM first_films f JOIN means m USING (movie_id)
