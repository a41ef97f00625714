-- Validation loss per run and epoch under three reductions.
WITH db AS (SELECT DISTINCT run_id, epoch, split, batch_id, n, loss FROM batch_losses)
SELECT run_id, epoch, avg(loss) AS batch_mean, sum(loss * n) / sum(n) AS row_mean,
       sum(loss) / sum(n) AS batch_sum_per_row, sum(n) AS n
FROM db WHERE split = 'val' GROUP BY run_id, epoch
