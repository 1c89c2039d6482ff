-- Per point file: lines, lines that do not parse, the first one's offset,
-- distinct lengths among parsing lines, and whether the file passes.
WITH l AS (
  SELECT *, regexp_replace(line, '\r$', '') AS body FROM vector_lines
), f AS (
  SELECT *, CASE WHEN regexp_replace(body, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(body, ',+$', ''), ',') END AS fields
  FROM l
), p AS (
  SELECT *, regexp_matches(body, '^[\x00-\x20]*$') AS blank,
         list_bool_or(list_transform(fields, lambda x: NOT regexp_matches(
           regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
           '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|NaN|Infinity)$'))) AS bad_field
  FROM f
)
SELECT file_path, any_value(dataset) AS dataset, count(*) AS lines,
       count(*) FILTER (WHERE blank OR coalesce(bad_field, false)) AS bad_lines,
       min(byte_offset) FILTER (WHERE blank OR coalesce(bad_field, false)) AS first_bad_offset,
       count(DISTINCT len(fields)) FILTER (WHERE NOT (blank OR coalesce(bad_field, false)))::INT AS dims,
       count(*) FILTER (WHERE blank OR coalesce(bad_field, false)) = 0 AS strict_ok
FROM p GROUP BY file_path
