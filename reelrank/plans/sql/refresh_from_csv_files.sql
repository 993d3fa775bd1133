-- refresh_from_csv_files: DuckDB statement of the job's result over the tables as views.
WITH md AS (
  SELECT file_name, line_no, line, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS text FROM movie_lines WHERE line_no <> 1
),
mp AS (
  SELECT *, CASE WHEN regexp_matches(text, '\A(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?)(?:,(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?))*\z') THEN
      list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|(?:[^,"][^,]*)?)', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END)
    END AS fields
  FROM md WHERE text <> ''
),
mc AS (SELECT *, CASE WHEN fields IS NULL OR len(fields) <> 3 THEN 'field_count'
  WHEN NOT regexp_matches(regexp_replace(fields[1], '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]+$') THEN 'bad_id' END AS reason FROM mp),
first_films AS (
  SELECT CAST(regexp_replace(fields[1], '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) AS movie_id, fields[2] AS title, fields[3] AS genres
  FROM mc WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(regexp_replace(fields[1], '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) ORDER BY file_name, line_no) = 1
),
d AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM rating_lines WHERE line_no <> 1
),
p AS (
  SELECT *, CASE WHEN regexp_matches(text, '\A(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?)(?:,(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?))*\z') THEN
      list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|(?:[^,"][^,]*)?)', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END)
    END AS fields
  FROM d WHERE text <> ''
),
c AS (SELECT *, CASE WHEN fields IS NULL OR len(fields) <> 4 THEN 'field_count'
  WHEN NOT coalesce(regexp_matches(regexp_replace(fields[1], '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$'), false) THEN 'bad_user_id'
  WHEN NOT coalesce(regexp_matches(regexp_replace(fields[2], '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$'), false) THEN 'bad_movie_id'
  WHEN NOT coalesce(regexp_matches(regexp_replace(fields[3], '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$'), false) THEN 'bad_rating'
  WHEN NOT coalesce(regexp_matches(regexp_replace(fields[4], '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$'), false) THEN 'bad_timestamp' END AS reason FROM p),
votes AS (SELECT CAST(regexp_replace(fields[2], '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) AS movie_id, CAST(regexp_replace(fields[3], '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS rating FROM c WHERE reason IS NULL),
means AS (
  SELECT movie_id, count(rating) AS votes, round_even(avg(rating) * 100000, 0) / 100000 AS rating
  FROM votes WHERE rating IS NOT NULL GROUP BY movie_id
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
)
SELECT * FROM catalog
