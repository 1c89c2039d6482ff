-- Every distinct fleet_vibration point shifted by [1, 2, 3, 4, 5].
SELECT point_id,
  CASE WHEN features IS NULL THEN NULL
       WHEN len(features) = 0 THEN [1.0, 2.0, 3.0, 4.0, 5.0]
       WHEN len(features) = 5 THEN list_transform(list_zip(features, [1.0, 2.0, 3.0, 4.0, 5.0]), lambda z: z[1] + z[2])
  END AS shifted
FROM (SELECT DISTINCT ON (point_id) * FROM point_vectors WHERE dataset = 'fleet_vibration')
