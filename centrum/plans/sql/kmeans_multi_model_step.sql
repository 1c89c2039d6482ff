-- One step for every finished model with a usable generation 0.
WITH lines AS (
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
), g0 AS (
  SELECT * FROM centres WHERE generation = 0
), okm AS (
  SELECT g0.model_id FROM g0 JOIN cluster_models m USING (model_id) WHERE m.status = 'done'
  GROUP BY ALL HAVING count(*) = count(DISTINCT cid) AND count(DISTINCT len(c)) = 1
    AND bool_and(true)
), nobad AS (
  SELECT model_id FROM okm WHERE model_id NOT IN (SELECT model_id FROM parsed WHERE generation = 0 AND NOT ok)
), pts AS (
  SELECT DISTINCT ON (point_id) * FROM point_vectors
), d AS (
  SELECT m.model_id, p.point_id, p.features, g0.cid, CASE WHEN len(p.features) = len(g0.c) THEN sqrt(list_sum(list_transform(list_zip(p.features, g0.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) END AS dist
  FROM nobad m JOIN cluster_models r USING (model_id) JOIN pts p ON p.dataset = r.dataset
  JOIN g0 ON g0.model_id = m.model_id
  WHERE p.features IS NOT NULL AND NOT list_bool_or(list_transform(p.features, lambda x: x IS NULL))
), best AS (
  SELECT * FROM d WHERE isfinite(dist)
  QUALIFY row_number() OVER (PARTITION BY model_id, point_id ORDER BY dist, cid) = 1
), n AS (
  SELECT model_id, cid, count(*) AS n FROM best GROUP BY ALL
), s AS (
  SELECT model_id, cid, j, sum(x) AS s FROM (
    SELECT model_id, cid, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM best)
  GROUP BY ALL
)
SELECT n.model_id, n.cid AS cluster_id, n.n AS num_points, list(s.s / n.n ORDER BY s.j) AS center
FROM n JOIN s USING (model_id, cid) GROUP BY n.model_id, n.cid, n.n
