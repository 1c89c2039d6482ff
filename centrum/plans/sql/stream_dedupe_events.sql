-- Each event once, as its earliest arrival.
SELECT event_id, model_id, event_time, features, producer, arrival_time FROM point_stream
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1
