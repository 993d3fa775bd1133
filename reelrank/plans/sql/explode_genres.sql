-- explode_genres: DuckDB statement of the job's result over the tables as views.
WITH first_films AS (
  SELECT movie_id, title, genres, pos FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pos) = 1
),
pieces AS (
  SELECT movie_id, string_split(genres, '|') AS parts FROM first_films
  WHERE genres IS NOT NULL AND lower(genres) <> '(no genres listed)'
)
SELECT movie_id, CAST(i AS INTEGER) AS token_no, parts[i] AS genre, upper(parts[i]) AS genre_key
FROM pieces, generate_series(1, len(parts)) AS g(i)
WHERE NOT regexp_matches(parts[i], '^[ \t]*$')
