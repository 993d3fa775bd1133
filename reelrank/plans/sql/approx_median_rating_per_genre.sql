-- approx_median_rating_per_genre: DuckDB statement of the job's result over the tables as views.
WITH first_films AS (
  SELECT movie_id, title, genres, pos FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pos) = 1
),
pieces AS (
  SELECT movie_id, string_split(genres, '|') AS parts FROM first_films
  WHERE genres IS NOT NULL AND lower(genres) <> '(no genres listed)'
),
film_keys AS (
  SELECT DISTINCT movie_id, upper(parts[i]) AS genre_key
  FROM pieces, generate_series(1, len(parts)) AS g(i)
  WHERE NOT regexp_matches(parts[i], '^[ \t]*$')
),
hist AS (
  SELECT k.genre_key, r.rating, count(*) AS c
  FROM ratings r JOIN film_keys k USING (movie_id) WHERE r.rating IS NOT NULL
  GROUP BY k.genre_key, r.rating
),
cum AS (
  SELECT genre_key, rating,
    sum(c) OVER (PARTITION BY genre_key ORDER BY rating ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
    sum(c) OVER (PARTITION BY genre_key) AS votes
  FROM hist
)
SELECT genre_key, any_value(votes) AS votes, min(rating) AS median_est FROM cum
WHERE upto * 2 >= votes GROUP BY genre_key
