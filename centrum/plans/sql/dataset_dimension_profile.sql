-- Per data set and vector length: points, defects and share of the data set.
WITH pts AS (SELECT DISTINCT ON (point_id) * FROM point_vectors)
SELECT dataset, len(features)::INT AS dim, count(*) AS points,
  count(*) FILTER (WHERE list_bool_or(list_transform(features, lambda x: isnan(x)))) AS with_nan,
  count(*) FILTER (WHERE list_bool_or(list_transform(features, lambda x: isinf(x)))) AS with_infinite,
  count(*) FILTER (WHERE list_bool_or(list_transform(features, lambda x: x IS NULL))) AS with_null_element,
  count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM pts GROUP BY 1, 2
