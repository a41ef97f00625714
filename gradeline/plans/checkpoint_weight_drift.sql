-- L2 distance of every parameter from its value at the run's previous saved epoch.
WITH p AS (
  SELECT run_id, epoch, layer, kind, i, j - 1 AS j, value[j]::DOUBLE AS value
  FROM (SELECT *, unnest(range(1, len(value) + 1)) AS j FROM checkpoint_tensors)),
l AS (
  SELECT *, lag(value) OVER w AS prev, lag(epoch) OVER w AS pe
  FROM p WINDOW w AS (PARTITION BY run_id, layer, kind, i, j ORDER BY epoch))
SELECT run_id, epoch, max(pe) AS prev_epoch, count(*) AS params,
       CASE WHEN max(pe) IS NOT NULL THEN sqrt(sum(power(value - prev, 2))) END AS drift
FROM l GROUP BY run_id, epoch
