-- First epoch with loss below 0.1 (highest-seq report per epoch) and epochs reported.
WITH el AS (
  SELECT run_id, epoch, arg_max_null(loss, seq) AS loss, max(seq) AS seq
  FROM (SELECT DISTINCT run_id, seq, epoch, loss FROM run_events WHERE kind = 'epoch_done') GROUP BY run_id, epoch)
SELECT run_id, min(epoch) FILTER (WHERE loss < 0.1 AND CAST(loss AS VARCHAR) NOT IN ('nan', '-nan')) AS first_epoch,
       count(DISTINCT epoch) AS epochs
FROM el GROUP BY run_id
