-- One k-means step of the first finished request from its generation 0:
-- nearest centre per distinct point (square roots compared, lowest id on ties),
-- then count and element-wise mean per cluster.
WITH req AS (
  SELECT model_id, dataset FROM cluster_models WHERE status = 'done' ORDER BY model_id LIMIT 1
), cl AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM centroid_lines
  WHERE model_id = (SELECT model_id FROM req) AND generation = 0
    AND file_name NOT LIKE '\_%' ESCAPE '\' AND line IS NOT NULL AND trim(line) <> ''
), centres AS (
  SELECT trim(f[1])::INT AS cid, list_transform(f[3:], lambda x: trim(x)::DOUBLE) AS c FROM cl
), pts AS (
  SELECT DISTINCT ON (point_id) point_id, features
  FROM point_vectors WHERE dataset = (SELECT dataset FROM req)
), d AS (
  SELECT p.point_id, p.features, c.cid,
         sqrt(list_sum(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS dist
  FROM pts p, centres c
  WHERE p.features IS NOT NULL AND len(p.features) = len(c.c)
    AND NOT list_bool_or(list_transform(p.features, lambda x: x IS NULL))
), best AS (
  SELECT point_id, features, cid FROM d
  WHERE isfinite(dist)
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY dist, cid) = 1
), dims AS (
  SELECT cid, generate_subscripts(features, 1) AS j, unnest(features) AS x FROM best
), means AS (
  SELECT cid, j, avg(x) AS m FROM dims GROUP BY cid, j
)
SELECT cid AS cluster_id, (SELECT count(*) FROM best b WHERE b.cid = means.cid) AS num_points,
       list(m ORDER BY j) AS center
FROM means GROUP BY cid ORDER BY cid
