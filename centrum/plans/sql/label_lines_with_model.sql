-- The first finished request's raw lines labelled with generation iterations-1.
WITH req AS (
  SELECT model_id, input_path, iterations FROM cluster_models WHERE status = 'done' ORDER BY model_id LIMIT 1
), lines AS (
  SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS body
  FROM centroid_lines
  WHERE line IS NOT NULL AND NOT starts_with(file_name, '_')
    AND NOT regexp_full_match(regexp_replace(line, '\r$', ''), '[\x00-\x20]*')
), fields AS (
  SELECT *, CASE WHEN body = '' THEN []::VARCHAR[]
                 ELSE list_transform(string_split(body, ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END AS f
  FROM lines
), parsed AS (
  SELECT model_id, generation, file_name, line_no,
         (len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
          AND TRY_CAST(f[1] AS INT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
          AND list_bool_and(list_transform(f[3:], lambda x: regexp_full_match(x, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|NaN|Infinity)')))) AS ok,
         f
  FROM fields
), centres AS (
  SELECT model_id, generation, file_name, line_no, CAST(f[1] AS INT) AS cid, CAST(f[2] AS BIGINT) AS cnt,
         list_transform(f[3:], lambda x: CASE WHEN regexp_full_match(x, '[+-]?NaN') THEN 'NaN'::DOUBLE WHEN regexp_full_match(x, '[+]?Infinity') THEN 'Infinity'::DOUBLE WHEN x = '-Infinity' THEN '-Infinity'::DOUBLE ELSE CAST(regexp_replace(x, '[dDfF]$', '') AS DOUBLE) END) AS c
  FROM parsed WHERE ok
), g AS (
  SELECT cid, c FROM centres WHERE model_id = (SELECT model_id FROM req)
    AND generation = (SELECT iterations - 1 FROM req)
), l AS (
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
), pts AS (
  SELECT file_path, byte_offset, body0, list_transform(fields, lambda x: CASE WHEN regexp_full_match(x, '[+-]?NaN') THEN 'NaN'::DOUBLE WHEN regexp_full_match(x, '[+]?Infinity') THEN 'Infinity'::DOUBLE WHEN x = '-Infinity' THEN '-Infinity'::DOUBLE ELSE CAST(regexp_replace(x, '[dDfF]$', '') AS DOUBLE) END) AS x
  FROM p WHERE reason IS NULL AND starts_with(file_path, (SELECT input_path FROM req))
), d AS (
  SELECT p.file_path, p.byte_offset, p.body0, g.cid, CASE WHEN len(p.x) = len(g.c) THEN sqrt(list_sum(list_transform(list_zip(p.x, g.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) END AS dist FROM pts p, g
), best AS (
  SELECT * FROM d WHERE isfinite(dist)
  QUALIFY row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY dist, cid) = 1
)
SELECT file_path, byte_offset, cid AS cluster_id, body0 || ',' || cid AS labeled_line FROM best
