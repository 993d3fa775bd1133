-- movies_without_year: DuckDB statement of the job's result over the tables as views.
WITH first_films AS (
  SELECT movie_id, title, genres, pos FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pos) = 1
)
SELECT movie_id, title FROM first_films WHERE title IS NULL OR NOT regexp_matches(title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\(([0-9]{4})\)[ \t\x{A0}]*$')
