-- Labels by generation N-1 with the centre and count generation N saved for
-- that id (nulls when it has none).
WITH req AS (
  SELECT model_id, dataset, iterations FROM cluster_models WHERE status = 'done' ORDER BY model_id LIMIT 1
), pts AS (
  SELECT DISTINCT ON (point_id) * FROM point_vectors WHERE dataset = (SELECT dataset FROM req)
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
), gn AS (
  SELECT cid, cnt, c FROM centres WHERE model_id = (SELECT model_id FROM req)
    AND generation = (SELECT iterations FROM req)
), d AS (
  SELECT p.point_id, g.cid, CASE WHEN len(p.features) = len(g.c) THEN sqrt(list_sum(list_transform(list_zip(p.features, g.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) END AS dist FROM pts p, g WHERE p.features IS NOT NULL AND NOT list_bool_or(list_transform(p.features, lambda x: x IS NULL))
), best AS (
  SELECT * FROM d WHERE isfinite(dist)
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY dist, cid) = 1
)
SELECT b.point_id, b.cid AS cluster_id, gn.cnt AS num_points, gn.c AS center
FROM best b LEFT JOIN gn USING (cid)
