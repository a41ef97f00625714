-- Four metrics per run, epoch and split from the distinct batch losses.
WITH db AS (SELECT DISTINCT run_id, epoch, split, batch_id, n, loss FROM batch_losses),
s AS (SELECT run_id, epoch, split, avg(loss) AS loss, sum(loss * n) / sum(n) AS weighted_loss,
             sum(n)::DOUBLE AS rows, count(*)::DOUBLE AS batches FROM db GROUP BY run_id, epoch, split)
SELECT run_id, epoch, split, 'loss' AS metric, loss AS value FROM s
UNION ALL SELECT run_id, epoch, split, 'weighted_loss', weighted_loss FROM s
UNION ALL SELECT run_id, epoch, split, 'rows', rows FROM s
UNION ALL SELECT run_id, epoch, split, 'batches', batches FROM s
