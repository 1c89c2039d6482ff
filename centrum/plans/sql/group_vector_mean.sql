-- Element-wise mean per data set and vector length over distinct points
-- without a null or empty vector or a null element.
WITH pts AS (
  SELECT DISTINCT ON (point_id) * FROM point_vectors
), ok AS (
  SELECT * FROM pts WHERE features IS NOT NULL AND len(features) > 0
    AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL))
), n AS (
  SELECT dataset, len(features) AS dim, count(*) AS points FROM ok GROUP BY ALL
), s AS (
  SELECT dataset, dim, j, sum(x) AS s FROM (
    SELECT dataset, len(features) AS dim, unnest(features) AS x, generate_subscripts(features, 1) AS j
    FROM ok) GROUP BY ALL
)
SELECT n.dataset, n.dim::INT AS dim, n.points, list(s.s / n.points ORDER BY s.j) AS mean
FROM n JOIN s USING (dataset, dim) GROUP BY n.dataset, n.dim, n.points
