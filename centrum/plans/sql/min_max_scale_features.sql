-- Clean points scaled per data set and coordinate to 0..1 (NaN where constant).
WITH pts AS (
  SELECT DISTINCT ON (point_id) point_id, dataset, features FROM point_vectors
), mode AS (
  SELECT dataset, len FROM (
    SELECT dataset, len(features) AS len, count(*) AS n FROM pts WHERE features IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY n DESC, len) = 1
), clean AS (
  SELECT p.* FROM pts p JOIN mode m USING (dataset)
  WHERE p.features IS NOT NULL AND len(p.features) = m.len
    AND NOT list_bool_or(list_transform(p.features, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
), u AS (
  SELECT dataset, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM clean
), st AS (
  SELECT dataset, list(lo ORDER BY j) AS lo, list(hi ORDER BY j) AS hi
  FROM (SELECT dataset, j, min(x) AS lo, max(x) AS hi FROM u GROUP BY ALL) GROUP BY ALL
)
SELECT c.point_id, c.dataset,
  list_transform(list_zip(c.features, st.lo, st.hi),
                 lambda z: CASE WHEN z[3] = z[2] THEN 'NaN'::DOUBLE ELSE (z[1] - z[2]) / (z[3] - z[2]) END) AS scaled
FROM clean c JOIN st USING (dataset)
