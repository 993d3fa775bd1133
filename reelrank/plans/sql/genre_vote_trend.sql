-- genre_vote_trend: DuckDB statement of the job's result over the tables as views.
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
)
SELECT k.genre_key, CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS votes, avg(r.rating) AS mean_rating
FROM ratings r JOIN film_keys k USING (movie_id) WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
GROUP BY k.genre_key, 2
