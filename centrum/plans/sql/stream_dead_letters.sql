-- First arrivals that cannot be labelled, per model and reason.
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
), ev AS (
  SELECT * FROM point_stream
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1
), d AS (
  SELECT e.event_id, f.cid, CASE WHEN len(e.features) = len(f.c) THEN sqrt(list_sum(list_transform(list_zip(e.features, f.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) END AS dist
  FROM ev e JOIN ok USING (model_id) JOIN fin f USING (model_id)
  WHERE e.features IS NOT NULL AND NOT list_bool_or(list_transform(e.features, lambda x: x IS NULL))
), labelled AS (
  SELECT DISTINCT event_id FROM d WHERE isfinite(dist)
), r AS (
  SELECT e.model_id,
    CASE WHEN e.model_id NOT IN (SELECT model_id FROM cluster_models) THEN 'unknown_model'
         WHEN e.model_id NOT IN (SELECT model_id FROM last) THEN 'no_complete_generation'
         WHEN e.model_id NOT IN (SELECT model_id FROM ok) THEN 'bad_model'
         WHEN e.event_id NOT IN (SELECT event_id FROM labelled) THEN 'unassignable' END AS reason
  FROM ev e
)
SELECT model_id, reason, count(*) AS events FROM r WHERE reason IS NOT NULL GROUP BY ALL
