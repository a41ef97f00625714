-- Config, last and best epoch loss, checkpoints and end state per run.
WITH ev AS (SELECT DISTINCT run_id, seq, kind, epoch, loss FROM run_events),
done AS (SELECT * FROM ev WHERE kind = 'epoch_done'),
last AS (SELECT run_id, arg_max_null(epoch, seq) AS last_epoch, arg_max_null(loss, seq) AS last_loss FROM done GROUP BY run_id),
fin AS (SELECT * FROM done WHERE loss IS NOT NULL AND CAST(loss AS VARCHAR) NOT IN ('nan', '-nan')),
best AS (SELECT run_id, min(loss) AS best_loss, arg_min_null(epoch, (loss, epoch IS NULL, epoch)) AS best_epoch FROM fin GROUP BY run_id),
ck AS (SELECT run_id, count(DISTINCT seq) AS checkpoints FROM ev WHERE kind = 'checkpoint_saved' GROUP BY run_id),
en AS (SELECT run_id, arg_max(kind, seq) AS ended FROM ev WHERE kind IN ('finished', 'error', 'stopped') GROUP BY run_id)
SELECT r.run_id, r.model, r.lr, r.epochs, l.last_epoch, l.last_loss, b.best_loss, b.best_epoch,
       coalesce(c.checkpoints, 0) AS checkpoints, e.ended
FROM training_runs r LEFT JOIN last l USING (run_id) LEFT JOIN best b USING (run_id)
LEFT JOIN ck c USING (run_id) LEFT JOIN en e USING (run_id)
