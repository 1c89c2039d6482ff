-- Per data set and requested k: the lowest SSE of its finished models, how many
-- models share that k, and the elbow (largest second difference of SSE over
-- neighbouring rows in k order, lowest k on ties; needs three rows).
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
), last AS (
  SELECT model_id, max(generation) AS L FROM centroid_lines WHERE file_name = '_SUCCESS' GROUP BY ALL
), fin AS (
  SELECT c.* FROM centres c JOIN last ON c.model_id = last.model_id AND c.generation = last.L
), ok AS (
  SELECT model_id FROM fin GROUP BY ALL
  HAVING count(*) = count(DISTINCT cid) AND count(DISTINCT len(c)) = 1
), models AS (
  SELECT m.model_id, m.dataset, m.k FROM cluster_models m JOIN ok USING (model_id) WHERE m.status = 'done'
), pts AS (
  SELECT DISTINCT ON (point_id) * FROM point_vectors
), d AS (
  SELECT m.model_id, p.point_id, CASE WHEN len(p.features) = len(f.c) THEN sqrt(list_sum(list_transform(list_zip(p.features, f.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) END AS dist
  FROM models m JOIN pts p ON p.dataset = m.dataset JOIN fin f ON f.model_id = m.model_id
  WHERE p.features IS NOT NULL AND NOT list_bool_or(list_transform(p.features, lambda x: x IS NULL))
), best AS (
  SELECT model_id, point_id, min(dist) AS dist FROM d WHERE isfinite(dist) GROUP BY ALL
), s AS (
  SELECT model_id, count(*) AS points, sum(dist * dist) AS sse FROM best GROUP BY ALL
), scored AS (
  SELECT m.model_id, m.dataset, m.k, coalesce(s.sse, 0.0) AS sse
  FROM models m LEFT JOIN s USING (model_id)
), per_k AS (
  SELECT dataset, k, min(sse) AS sse, count(*) AS models FROM scored GROUP BY ALL
), bends AS (
  SELECT *, lag(sse) OVER w - 2 * sse + lead(sse) OVER w AS bend,
         count(*) OVER (PARTITION BY dataset) AS n
  FROM per_k WINDOW w AS (PARTITION BY dataset ORDER BY k)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY bend DESC NULLS LAST, k) AS r FROM bends
)
SELECT dataset, k, sse, models, coalesce(r = 1 AND bend IS NOT NULL AND n >= 3, false) AS elbow
FROM ranked
