-- Header name to column name per file and position.
WITH h AS (SELECT file_name, string_split(regexp_replace(line, '\r$', ''), ';') AS f FROM raw_lines WHERE line_no = 1)
SELECT file_name, CAST(i AS INTEGER) AS position, regexp_replace(f[i], '^"|"$', '', 'g') AS raw_name,
       replace(regexp_replace(f[i], '^"|"$', '', 'g'), ' ', '_') AS column_name
FROM h, range(1, len(f) + 1) AS t(i)
