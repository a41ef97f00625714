-- The last event before each silence of more than 60 s of a run that hadn't ended.
WITH last_of_ts AS (
  SELECT run_id, ts, max(seq) AS seq, arg_max(kind, seq) AS kind FROM run_events GROUP BY run_id, ts),
followed AS (
  SELECT *, coalesce(lead(ts) OVER (PARTITION BY run_id ORDER BY ts), (SELECT max(ts) FROM run_events)) AS next_ts FROM last_of_ts)
SELECT run_id, ts AS silent_since, seq AS last_seq, kind AS last_kind
FROM followed
WHERE next_ts > ts + INTERVAL 60 SECOND AND kind NOT IN ('finished', 'stopped', 'error')
