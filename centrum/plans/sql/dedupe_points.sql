-- Each point id once with all its columns.
SELECT DISTINCT ON (point_id) point_id, dataset, features, observed_at, ingested_at, source
FROM point_vectors
