-- Per request with a saved generation 0: centre dimension, points of its data
-- set, those with that many elements and the share.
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
), has0 AS (
  SELECT DISTINCT model_id FROM centroid_lines WHERE generation = 0
), dims AS (
  SELECT model_id, CASE WHEN count(DISTINCT len(c)) = 1 THEN min(len(c)) END AS model_dim
  FROM centres WHERE generation = 0 GROUP BY ALL
), pts AS (
  SELECT DISTINCT ON (point_id) * FROM point_vectors
), j AS (
  SELECT m.model_id, m.dataset, d.model_dim,
         (SELECT count(*) FROM pts WHERE pts.dataset = m.dataset) AS points,
         (SELECT count(*) FROM pts WHERE pts.dataset = m.dataset AND pts.features IS NOT NULL
            AND len(pts.features) = d.model_dim) AS matching
  FROM cluster_models m JOIN has0 USING (model_id) LEFT JOIN dims d USING (model_id)
)
SELECT model_id, dataset, model_dim::INT AS model_dim, points, matching,
       CASE WHEN points > 0 THEN matching / points END AS share_matching
FROM j
