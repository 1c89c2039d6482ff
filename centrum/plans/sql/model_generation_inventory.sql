-- Saved generations per request against its status.
WITH per AS (
  SELECT model_id, count(DISTINCT generation) AS saved,
         max(generation) FILTER (WHERE file_name = '_SUCCESS') AS done,
         bool_or(generation = 0) AS has0
  FROM centroid_lines GROUP BY model_id
), j AS (
  SELECT m.model_id, m.status, m.iterations, coalesce(per.saved, 0) AS saved,
         coalesce(per.done, CASE WHEN per.has0 THEN 0 END) AS last
  FROM cluster_models m LEFT JOIN per USING (model_id)
)
SELECT model_id, status, saved::INT AS generations_saved, last::INT AS last_complete,
       (iterations - last)::INT AS steps_missing,
       CASE lower(trim(status))
         WHEN 'done' THEN coalesce(last = iterations, false)
         WHEN 'stopped' THEN coalesce(last < iterations, false)
         WHEN 'queued' THEN saved = 0
         ELSE false END AS consistent
FROM j
