-- History lines loaded as events: blank lines skipped, a bad line stops its file.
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
), stops AS (
  SELECT file_name, min(line_no) AS stop FROM p WHERE bad GROUP BY 1
)
SELECT p.file_name, p.line_no,
       CAST(cells[1] AS BIGINT) AS userid, CAST(cells[2] AS BIGINT) AS itemid,
       CAST(cells[3] AS BIGINT) AS categoryid, coalesce(cells[4], '') AS behavior,
       CAST(cells[5] AS BIGINT) * 1000 AS "timestamp"
FROM p LEFT JOIN stops USING (file_name)
WHERE stop IS NULL OR p.line_no < stop
