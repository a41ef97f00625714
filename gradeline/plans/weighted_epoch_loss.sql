-- Training loss per run and epoch: mean over distinct batches and mean over their rows.
WITH db AS (SELECT DISTINCT run_id, epoch, batch_id, n, loss FROM batch_losses WHERE split = 'train')
SELECT run_id, epoch, avg(loss) AS loss, CASE WHEN sum(n) > 0 THEN sum(loss * n) / sum(n) END AS weighted_loss
FROM db GROUP BY run_id, epoch
