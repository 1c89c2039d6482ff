-- Every raw point line that parses, as a vector.
WITH l AS (
  SELECT *, regexp_replace(line, '\r$', '') AS body0 FROM vector_lines
), f AS (
  SELECT *, CASE WHEN regexp_replace(body0, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE list_transform(string_split(regexp_replace(body0, ',+$', ''), ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END AS fields
  FROM l
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(body0, '[\x00-\x20]*') THEN 'blank'
         WHEN list_bool_or(list_transform(fields, lambda x: x = '')) THEN 'empty_field'
         WHEN list_bool_or(list_transform(fields, lambda x: NOT regexp_full_match(x, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|NaN|Infinity)'))) THEN 'not_a_number'
    END AS reason
  FROM f
)
SELECT dataset, file_path, byte_offset, list_transform(fields, lambda x: CASE WHEN regexp_full_match(x, '[+-]?NaN') THEN 'NaN'::DOUBLE WHEN regexp_full_match(x, '[+]?Infinity') THEN 'Infinity'::DOUBLE WHEN x = '-Infinity' THEN '-Infinity'::DOUBLE ELSE CAST(regexp_replace(x, '[dDfF]$', '') AS DOUBLE) END) AS features
FROM p WHERE reason IS NULL
