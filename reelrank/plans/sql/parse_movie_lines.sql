-- parse_movie_lines: DuckDB statement of the job's result over the tables as views.
WITH d AS (
  SELECT file_name, line_no, line, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS text FROM movie_lines WHERE line_no <> 1
),
p AS (
  SELECT *, CASE WHEN regexp_matches(text, '\A(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?)(?:,(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?))*\z') THEN
      list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|(?:[^,"][^,]*)?)', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END)
    END AS fields
  FROM d WHERE text <> ''
),
c AS (SELECT *, CASE WHEN fields IS NULL OR len(fields) <> 3 THEN 'field_count'
  WHEN NOT regexp_matches(regexp_replace(fields[1], '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]+$') THEN 'bad_id' END AS reason FROM p)
SELECT CAST(regexp_replace(fields[1], '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) AS movie_id, fields[2] AS title, fields[3] AS genres, file_name, line_no
FROM c WHERE reason IS NULL
