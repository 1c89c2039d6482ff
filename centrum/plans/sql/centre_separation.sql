-- Each centre's nearest other centre in every valid generation with two or more.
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
), valid AS (
  SELECT model_id, generation FROM centres GROUP BY ALL
  HAVING count(*) = count(DISTINCT cid) AND count(DISTINCT len(c)) = 1 AND count(*) >= 2
    AND NOT bool_or(list_bool_or(list_transform(c, lambda x: isnan(x) OR isinf(x))))
), nobad AS (
  SELECT v.* FROM valid v WHERE (model_id, generation) NOT IN
    (SELECT model_id, generation FROM parsed WHERE NOT ok)
), c AS (
  SELECT c.* FROM centres c JOIN nobad USING (model_id, generation)
), d AS (
  SELECT a.model_id, a.generation, a.cid, b.cid AS other, CASE WHEN len(a.c) = len(b.c) THEN sqrt(list_sum(list_transform(list_zip(a.c, b.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) END AS dist
  FROM c a JOIN c b ON a.model_id = b.model_id AND a.generation = b.generation AND a.cid <> b.cid
)
SELECT model_id, generation, cid AS cluster_id, other AS nearest_id, dist AS distance FROM d
WHERE isfinite(dist)
QUALIFY row_number() OVER (PARTITION BY model_id, generation, cid ORDER BY dist, other) = 1
