-- Final loss statistics of runs by model, target and learning rate.
WITH fl AS (
  SELECT run_id, arg_max_null(loss, seq) AS final_loss FROM run_events WHERE kind = 'epoch_done' GROUP BY run_id),
j AS (
  SELECT r.model, r.target, r.lr,
         CASE WHEN CAST(f.final_loss AS VARCHAR) NOT IN ('nan', '-nan') THEN f.final_loss END AS ok
  FROM training_runs r LEFT JOIN fl f USING (run_id))
SELECT model, target, lr, count(*) AS runs, avg(ok) AS mean_final_loss, min(ok) AS min_final_loss
FROM j GROUP BY model, target, lr
