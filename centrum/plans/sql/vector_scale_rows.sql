-- Every distinct fleet_vibration point multiplied by -2.5.
SELECT point_id, list_transform(features, lambda x: x * -2.5) AS scaled
FROM (SELECT DISTINCT ON (point_id) * FROM point_vectors WHERE dataset = 'fleet_vibration')
