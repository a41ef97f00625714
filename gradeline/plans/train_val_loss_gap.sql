-- Train and validation mean batch loss per run and epoch having both, and the gap.
WITH db AS (SELECT DISTINCT run_id, epoch, split, batch_id, n, loss FROM batch_losses),
s AS (SELECT run_id, epoch, split, avg(loss) AS loss FROM db GROUP BY run_id, epoch, split)
SELECT t.run_id, t.epoch, t.loss AS train_loss, v.loss AS val_loss, v.loss - t.loss AS gap
FROM s t JOIN s v ON t.run_id = v.run_id AND t.epoch = v.epoch AND t.split = 'train' AND v.split = 'val'
