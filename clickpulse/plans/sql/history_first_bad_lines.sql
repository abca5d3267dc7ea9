-- The first line of each history file that stops its load.
WITH l AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(line, ','), lambda c: trim(c, ' ' || chr(9))) AS cells
  FROM history_lines
  WHERE NOT regexp_full_match(line, '[ \t]*')
), p AS (
  SELECT *,
         len(cells) < 5
         OR NOT coalesce(regexp_full_match(cells[1], '[+-]?[0-9]+') AND TRY_CAST(cells[1] AS BIGINT) IS NOT NULL, false)
         OR NOT coalesce(regexp_full_match(cells[2], '[+-]?[0-9]+') AND TRY_CAST(cells[2] AS BIGINT) IS NOT NULL, false)
         OR NOT coalesce(regexp_full_match(cells[3], '[+-]?[0-9]+') AND TRY_CAST(cells[3] AS BIGINT) IS NOT NULL, false)
         OR NOT coalesce(regexp_full_match(cells[5], '[+-]?[0-9]+') AND TRY_CAST(cells[5] AS BIGINT) IS NOT NULL, false) AS bad
  FROM l
)
SELECT file_name, min(line_no) AS line_no, arg_min(line, line_no) AS line
FROM p WHERE bad GROUP BY 1
