-- Every usable saved generation of the first finished request scored on its
-- data set: assignable points, SSE to the nearest centre, clusters.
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
), mine AS (
  SELECT * FROM centres WHERE model_id = (SELECT model_id FROM req)
), bad AS (
  SELECT DISTINCT generation FROM parsed WHERE model_id = (SELECT model_id FROM req) AND NOT ok
), usable AS (
  SELECT generation FROM mine GROUP BY ALL
  HAVING count(*) = count(DISTINCT cid) AND count(DISTINCT len(c)) = 1
), g AS (
  SELECT m.* FROM mine m JOIN usable USING (generation) WHERE generation NOT IN (SELECT generation FROM bad)
), d AS (
  SELECT g.generation, p.point_id, CASE WHEN len(p.features) = len(g.c) THEN sqrt(list_sum(list_transform(list_zip(p.features, g.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) END AS dist FROM pts p, g WHERE p.features IS NOT NULL AND NOT list_bool_or(list_transform(p.features, lambda x: x IS NULL))
), best AS (
  SELECT generation, point_id, min(dist) AS dist FROM d WHERE isfinite(dist) GROUP BY ALL
), s AS (
  SELECT generation, count(*) AS points, sum(dist * dist) AS sse FROM best GROUP BY ALL
)
SELECT u.generation::INT AS generation, (SELECT count(DISTINCT cid) FROM g WHERE g.generation = u.generation)::INT AS clusters,
       coalesce(s.points, 0) AS points, coalesce(s.sse, 0.0) AS sse
FROM (SELECT DISTINCT generation FROM g) u LEFT JOIN s USING (generation)
