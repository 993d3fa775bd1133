-- merge_duplicate_films: DuckDB statement of the job's result over the tables as views.
WITH first_films AS (
  SELECT movie_id, title, genres FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pos) = 1
),
films AS (
  SELECT movie_id, genres, regexp_replace(title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\(([0-9]{4})\)[ \t\x{A0}]*$', '') AS title,
         CAST(regexp_extract(title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\(([0-9]{4})\)[ \t\x{A0}]*$', 1) AS INTEGER) AS year
  FROM first_films WHERE regexp_matches(title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\(([0-9]{4})\)[ \t\x{A0}]*$')
),
keyed AS (
  SELECT *, upper(strip_accents(regexp_replace(title, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS title_key FROM films
),
sums AS (SELECT movie_id, count(rating) AS votes, sum(rating) AS total FROM ratings GROUP BY movie_id),
merged AS (
  SELECT year, title_key, min(movie_id) AS movie_id, min_by(title, movie_id) AS title, count(*) AS ids,
         CAST(sum(votes) AS BIGINT) AS votes, round_even(sum(total) / sum(votes) * 100000, 0) / 100000 AS rating
  FROM keyed LEFT JOIN sums USING (movie_id) GROUP BY year, title_key HAVING sum(votes) > 0
),
tokens AS (
  SELECT DISTINCT year, title_key, upper(genre) AS genre_key
  FROM (SELECT year, title_key, unnest(string_split(genres, '|')) AS genre FROM keyed
        WHERE genres IS NOT NULL AND lower(genres) <> '(no genres listed)')
  WHERE NOT regexp_matches(genre, '^[ \t]*$')
)
SELECT movie_id, title, year, genre_key, ids, votes, rating FROM merged JOIN tokens USING (year, title_key)
