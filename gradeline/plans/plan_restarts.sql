-- Restart point of every run with events but no finish.
WITH live AS (
  SELECT r.run_id, r.epochs,
    (SELECT arg_max(kind, seq) FROM run_events e WHERE e.run_id = r.run_id AND kind IN ('error', 'stopped')) AS ended,
    coalesce((SELECT arg_max(epoch, seq) FROM run_events e WHERE e.run_id = r.run_id AND epoch IS NOT NULL
              AND kind IN ('epoch_done', 'checkpoint_loaded')), 0) AS reached
  FROM training_runs r
  WHERE r.run_id IN (SELECT run_id FROM run_events) AND r.run_id NOT IN (SELECT run_id FROM run_events WHERE kind = 'finished')),
saved AS (
  SELECT DISTINCT m.run_id, m.epoch FROM checkpoint_meta m
  SEMI JOIN checkpoint_tensors t ON t.run_id = m.run_id AND t.epoch = m.epoch WHERE json_valid(m.body)),
placed AS (
  SELECT l.*, coalesce((SELECT max(epoch) FROM saved s WHERE s.run_id = l.run_id AND s.epoch <= l.reached), 0) AS restart_epoch
  FROM live l)
SELECT run_id, ended, reached, restart_epoch, reached - restart_epoch AS epochs_lost,
       greatest(epochs - restart_epoch, 0) AS epochs_left
FROM placed
