-- Weight cells (tile 1) per run, epoch and layer; biases left out.
WITH c AS (
  SELECT run_id, epoch, layer, i, j - 1 AS j, value[j]::DOUBLE AS val
  FROM (SELECT *, unnest(range(1, len(value) + 1)) AS j FROM checkpoint_tensors WHERE kind = 'w'))
SELECT run_id, epoch, layer, i::INTEGER AS ti, j::INTEGER AS tj, avg(val) AS value, count(*) AS cells
FROM c GROUP BY run_id, epoch, layer, i, j
