-- Per model: rows, repeats, and problems counted over distinct summary ids.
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
  SELECT model_id, CASE WHEN count(DISTINCT len(c)) = 1 THEN min(len(c)) END AS dim
  FROM centres WHERE generation = 0 GROUP BY model_id
), raw AS (
  SELECT model_id, count(*) AS rows, count(*) - count(DISTINCT summary_id) AS repeats
  FROM cluster_summaries GROUP BY model_id
), d AS (
  SELECT DISTINCT ON (summary_id) * FROM cluster_summaries
)
SELECT d.model_id, any_value(raw.rows) AS rows, any_value(raw.repeats) AS repeats,
  count(*) FILTER (WHERE d.cluster_id < 1) AS no_cluster,
  count(*) FILTER (WHERE d.cluster_id > m.k) AS unknown_cluster,
  count(*) FILTER (WHERE d.num_points = 0) AS empty,
  count(*) FILTER (WHERE d.center IS NULL AND d.num_points > 0) AS null_center,
  CASE WHEN any_value(g0.dim) IS NOT NULL
       THEN count(*) FILTER (WHERE d.center IS NOT NULL AND len(d.center) <> g0.dim) END AS odd_length,
  count(*) FILTER (WHERE d.center IS NOT NULL
                   AND list_bool_or(list_transform(d.center, lambda x: isnan(x) OR isinf(x)))) AS not_finite
FROM d JOIN raw USING (model_id)
LEFT JOIN cluster_models m USING (model_id) LEFT JOIN g0 USING (model_id)
GROUP BY d.model_id
