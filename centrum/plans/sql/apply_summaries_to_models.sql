-- Finished models' latest usable generations folded with their merged summaries.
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
), base AS (
  SELECT f.* FROM fin f JOIN ok USING (model_id)
  JOIN cluster_models m USING (model_id) WHERE m.status = 'done'
), s AS (
  SELECT DISTINCT ON (summary_id) * FROM cluster_summaries
), adds AS (
  SELECT s.* FROM s JOIN base b ON b.model_id = s.model_id AND b.cid = s.cluster_id
  WHERE s.num_points > 0 AND s.center IS NOT NULL AND len(s.center) = len(b.c)
), m AS (
  SELECT model_id, cluster_id AS cid, sum(num_points) AS m FROM adds GROUP BY ALL
), w AS (
  SELECT model_id, cid, j, sum(num_points * x) AS w FROM (
    SELECT model_id, cluster_id AS cid, num_points, unnest(center) AS x,
           generate_subscripts(center, 1) AS j FROM adds) GROUP BY ALL
), ws AS (
  SELECT model_id, cid, list(w ORDER BY j) AS w FROM w GROUP BY ALL
)
SELECT b.model_id, b.cid AS cluster_id, (b.cnt + coalesce(m.m, 0))::BIGINT AS num_points,
  CASE WHEN m.m IS NULL THEN b.c
       ELSE list_transform(list_zip(b.c, ws.w), lambda z: (b.cnt * z[1] + z[2]) / (b.cnt + m.m)) END AS center
FROM base b LEFT JOIN m USING (model_id, cid) LEFT JOIN ws USING (model_id, cid)
