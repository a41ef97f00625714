-- Parameters of the latest restorable epoch of the smallest run_id, with seed and lr.
WITH p AS (
  SELECT meta_path, run_id, epoch, json_valid(body) AS parsed,
         CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM checkpoint_meta),
cat AS (
  SELECT meta_path, run_id, epoch, parsed,
         j->>'$.target_class' AS target_class,
         (j->>'$.seed')::DECIMAL(20,0) AS seed,
         (j->>'$.lr')::DOUBLE AS lr,
         (j->>'$.target_epochs')::INTEGER AS target_epochs,
         coalesce((j->>'$.current_epoch')::INTEGER, (j->>'$.epoch')::INTEGER) AS epoch_json,
         CASE WHEN j->>'$.target_class' IS NOT NULL THEN 'logistic'
              WHEN j->>'$.epoch' IS NOT NULL THEN 'mlp' END AS shape
  FROM p),
r AS (
  SELECT DISTINCT c.run_id, c.epoch FROM cat c
  WHERE c.parsed AND EXISTS (SELECT 1 FROM checkpoint_tensors t WHERE t.run_id = c.run_id AND t.epoch = c.epoch)),
pick AS (SELECT run_id, max(epoch) AS epoch FROM r GROUP BY run_id ORDER BY run_id LIMIT 1),
body AS (SELECT c.seed, c.lr FROM cat c JOIN pick USING (run_id, epoch) WHERE c.parsed ORDER BY meta_path LIMIT 1)
SELECT layer, kind, i, (j - 1)::INTEGER AS j, value[j]::DOUBLE AS value, m[j]::DOUBLE AS m, v[j]::DOUBLE AS v, step,
       (SELECT seed FROM body) AS seed, (SELECT lr FROM body) AS lr
FROM (SELECT t.*, unnest(range(1, len(t.value) + 1)) AS j FROM checkpoint_tensors t JOIN pick USING (run_id, epoch))
