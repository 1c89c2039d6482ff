-- Per producer and UTC day of event time, over each event's first arrival:
-- events, late (over 2 h), very late (over 1 day) and the largest lag.
WITH ev AS (
  SELECT * FROM point_stream
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1
), lag AS (
  SELECT producer, CAST(timezone('UTC', event_time) AS DATE) AS day,
         (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS lag
  FROM ev
)
SELECT producer, day, count(*) AS events, count(*) FILTER (WHERE lag > 7200) AS late_events,
       count(*) FILTER (WHERE lag > 86400) AS very_late_events, max(lag) AS max_lag_seconds
FROM lag GROUP BY 1, 2
