-- Every distinct fleet_vibration point divided by 4.
SELECT point_id, list_transform(features, lambda x: x / 4.0) AS divided
FROM (SELECT DISTINCT ON (point_id) * FROM point_vectors WHERE dataset = 'fleet_vibration')
