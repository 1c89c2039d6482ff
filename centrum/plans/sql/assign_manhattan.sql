-- Nearest centre under Manhattan distance.
WITH req AS (
  SELECT model_id, dataset, iterations FROM cluster_models
  WHERE status = 'done' ORDER BY model_id LIMIT 1
), cl AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f
  FROM centroid_lines
  WHERE model_id = (SELECT model_id FROM req)
    AND generation = (SELECT iterations FROM req)
    AND NOT starts_with(file_name, '_') AND line IS NOT NULL AND trim(line) <> ''
), centres AS (
  SELECT trim(f[1])::INT AS cid, list_transform(f[3:], lambda x: trim(x)::DOUBLE) AS c FROM cl
), pts AS (
  SELECT DISTINCT ON (point_id) * FROM point_vectors WHERE dataset = (SELECT dataset FROM req)
), d AS (
  SELECT p.point_id, c.cid, list_sum(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2]))) AS dist
  FROM pts p CROSS JOIN centres c
  WHERE p.features IS NOT NULL AND len(p.features) = len(c.c)
    AND NOT list_bool_or(list_transform(p.features, lambda x: x IS NULL))
), best AS (
  SELECT point_id, cid, dist FROM d WHERE isfinite(dist)
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY dist, cid) = 1
)
SELECT point_id, cid AS cluster_id, dist AS distance FROM best
