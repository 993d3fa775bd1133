-- split_title_year: DuckDB statement of the job's result over the tables as views.
SELECT pos, movie_id,
  CASE WHEN regexp_matches(title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\(([0-9]{4})\)[ \t\x{A0}]*$') THEN regexp_replace(title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\(([0-9]{4})\)[ \t\x{A0}]*$', '') ELSE title END AS clean_title,
  CASE WHEN regexp_matches(title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\(([0-9]{4})\)[ \t\x{A0}]*$') THEN CAST(regexp_extract(title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\(([0-9]{4})\)[ \t\x{A0}]*$', 1) AS INTEGER) END AS year
FROM movies
