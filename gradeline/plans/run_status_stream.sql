-- Final per-run status folded from the events by seq.
WITH e AS (SELECT DISTINCT * FROM run_events),
g AS (
  SELECT run_id,
    arg_max_null(CASE kind WHEN 'started' THEN 'training' WHEN 'paused' THEN 'paused' WHEN 'checkpoint_loaded' THEN 'paused'
                 ELSE 'idle' END, seq) FILTER (WHERE kind IN ('started', 'paused', 'checkpoint_loaded', 'stopped', 'finished', 'error')) AS status,
    arg_max_null(epoch, seq) FILTER (WHERE kind IN ('batch_progress', 'epoch_done', 'checkpoint_loaded')) AS epoch,
    arg_max_null(loss, seq) FILTER (WHERE kind = 'epoch_done') AS loss,
    arg_max_null(current_batch, seq) FILTER (WHERE kind = 'batch_progress') AS cur,
    arg_max_null(total_batches, seq) FILTER (WHERE kind = 'batch_progress') AS tot,
    max(seq) FILTER (WHERE kind = 'batch_progress') AS bp,
    max(seq) FILTER (WHERE kind = 'epoch_done') AS ed,
    count(DISTINCT seq) FILTER (WHERE kind = 'checkpoint_saved') AS checkpoints
  FROM e GROUP BY run_id),
h AS (
  SELECT *, coalesce(tot, 0) AS total,
         CASE WHEN ed IS NOT NULL AND (bp IS NULL OR ed > bp) THEN coalesce(tot, 0) ELSE coalesce(cur, 0) END AS current
  FROM g)
SELECT run_id, coalesce(status, 'idle') AS status, coalesce(epoch, 0)::INTEGER AS epoch, loss,
       current AS current_batch, total AS total_batches, checkpoints,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * current / total END AS progress
FROM h
