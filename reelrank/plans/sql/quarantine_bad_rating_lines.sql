-- quarantine_bad_rating_lines: DuckDB statement of the job's result over the tables as views.
WITH d AS (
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
  WHEN NOT coalesce(regexp_matches(regexp_replace(fields[4], '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$'), false) THEN 'bad_timestamp' END AS reason FROM p)
SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL
