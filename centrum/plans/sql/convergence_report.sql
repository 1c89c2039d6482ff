-- Per model with a complete generation L: largest centre shift from L-1 to L,
-- clusters at start and end, and whether the run converged (tolerance 0.001).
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
), shift AS (
  SELECT e.model_id, max(CASE WHEN len(e.c) = len(b.c) THEN sqrt(list_sum(list_transform(list_zip(e.c, b.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) END) AS max_shift
  FROM centres e JOIN last USING (model_id) JOIN centres b
    ON b.model_id = e.model_id AND b.cid = e.cid AND b.generation = last.L - 1
  WHERE e.generation = last.L GROUP BY ALL
), st AS (
  SELECT model_id, count(DISTINCT cid) AS n FROM centres WHERE generation = 0 GROUP BY ALL
), en AS (
  SELECT c.model_id, count(DISTINCT c.cid) AS n FROM centres c JOIN last USING (model_id)
  WHERE c.generation = last.L GROUP BY ALL
)
SELECT last.model_id, last.L::INT AS last_generation, shift.max_shift,
       coalesce(st.n, 0)::INT AS clusters_start, coalesce(en.n, 0)::INT AS clusters_end,
       (coalesce(st.n, 0) - coalesce(en.n, 0))::INT AS lost,
       coalesce(shift.max_shift <= 0.001, false) AS converged
FROM last LEFT JOIN shift USING (model_id) LEFT JOIN st USING (model_id) LEFT JOIN en USING (model_id)
