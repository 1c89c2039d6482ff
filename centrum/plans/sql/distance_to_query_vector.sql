-- Euclidean distance of every distinct point of the first finished request's
-- data set to the centre of its cluster 1 in generation 0.
WITH req AS (
  SELECT model_id, dataset FROM cluster_models WHERE status = 'done' ORDER BY model_id LIMIT 1
), q AS (
  SELECT list_transform(string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',')[3:],
                        lambda x: trim(x)::DOUBLE) AS c
  FROM centroid_lines
  WHERE model_id = (SELECT model_id FROM req) AND generation = 0
    AND NOT starts_with(file_name, '_') AND line IS NOT NULL
    AND trim(string_split(line, ',')[1]) = '1'
), pts AS (
  SELECT DISTINCT ON (point_id) * FROM point_vectors WHERE dataset = (SELECT dataset FROM req)
)
SELECT p.point_id,
  CASE WHEN p.features IS NULL OR len(p.features) <> len(q.c)
         OR list_bool_or(list_transform(p.features, lambda x: x IS NULL)) THEN NULL
       ELSE sqrt(list_sum(list_transform(list_zip(p.features, q.c), lambda z: (z[1] - z[2]) * (z[1] - z[2]))))
  END AS distance
FROM pts p, q
