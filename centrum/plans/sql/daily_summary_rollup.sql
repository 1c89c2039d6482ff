-- One count and weighted mean per (model, cluster, day); the centre length is
-- each (model, cluster)'s most frequent over all days.
WITH s AS (
  SELECT DISTINCT ON (summary_id) * FROM cluster_summaries WHERE cluster_id >= 1
), mode AS (
  SELECT model_id, cluster_id, len FROM (
    SELECT model_id, cluster_id, len(center) AS len, count(*) AS n FROM s
    WHERE center IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY model_id, cluster_id ORDER BY n DESC, len) = 1
), counting AS (
  SELECT s.* FROM s JOIN mode m USING (model_id, cluster_id)
  WHERE s.num_points > 0 AND s.center IS NOT NULL AND len(s.center) = m.len
), tot AS (
  SELECT model_id, cluster_id, summary_date, sum(num_points) AS n, count(DISTINCT shard) AS shards
  FROM counting GROUP BY ALL
), w AS (
  SELECT model_id, cluster_id, summary_date, j, sum(num_points * x) AS w FROM (
    SELECT model_id, cluster_id, summary_date, num_points, unnest(center) AS x,
           generate_subscripts(center, 1) AS j
    FROM counting) GROUP BY ALL
)
SELECT t.model_id, t.cluster_id, t.summary_date, t.n::BIGINT AS num_points,
       list(w.w / t.n ORDER BY w.j) AS center, t.shards
FROM tot t JOIN w USING (model_id, cluster_id, summary_date)
GROUP BY t.model_id, t.cluster_id, t.summary_date, t.n, t.shards
