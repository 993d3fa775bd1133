-- best_per_decade_genre: DuckDB statement of the job's result over the tables as views.
WITH first_films AS (
  SELECT movie_id, title, genres, pos FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pos) = 1
),
means AS (
  SELECT movie_id, count(rating) AS votes,
         round_even(avg(rating) * 100000, 0) / 100000 AS rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
),
rated AS (
  SELECT f.movie_id, f.title AS raw_title, f.genres, m.rating
  FROM first_films f JOIN means m USING (movie_id)
),
cleaned AS (
  SELECT movie_id, regexp_replace(raw_title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\(([0-9]{4})\)[ \t\x{A0}]*$', '') AS title,
         CAST(regexp_extract(raw_title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\(([0-9]{4})\)[ \t\x{A0}]*$', 1) AS INTEGER) AS year, genres, rating
  FROM rated
  WHERE regexp_matches(raw_title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\(([0-9]{4})\)[ \t\x{A0}]*$')
    AND genres IS NOT NULL AND lower(genres) <> '(no genres listed)'
),
pieces AS (SELECT *, string_split(genres, '|') AS parts FROM cleaned),
tokens AS (
  SELECT movie_id, title, year, rating, parts[i] AS genre
  FROM pieces, generate_series(1, len(parts)) AS g(i)
),
catalog AS (
  SELECT movie_id, title, year, genre, upper(genre) AS genre_key, rating
  FROM tokens WHERE NOT regexp_matches(genre, '^[ \t]*$')
),
d AS (SELECT CAST(year - year % 10 AS INTEGER) AS decade, * FROM catalog)
SELECT decade, genre_key, movie_id, title, year, rating FROM d
QUALIFY row_number() OVER (PARTITION BY decade, genre_key ORDER BY rating DESC, year DESC, upper(title), movie_id, genre) = 1
