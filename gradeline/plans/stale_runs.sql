-- Runs with no end event, their last event and idle hours at the stream's end.
WITH g AS (
  SELECT run_id, max(ts) AS last_ts, max(seq) AS last_seq, count(DISTINCT seq) AS events,
         count(*) FILTER (WHERE kind IN ('finished', 'error', 'stopped')) AS ends
  FROM run_events GROUP BY run_id)
SELECT run_id, last_ts, last_seq, events,
       (epoch_us((SELECT max(ts) FROM run_events)) - epoch_us(last_ts)) / 3.6e9 AS idle_hours
FROM g WHERE ends = 0
