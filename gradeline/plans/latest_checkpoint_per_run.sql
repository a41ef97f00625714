-- Latest epoch with parsable metadata and saved weights, per run.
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
  WHERE c.parsed AND EXISTS (SELECT 1 FROM checkpoint_tensors t WHERE t.run_id = c.run_id AND t.epoch = c.epoch))
SELECT run_id, max(epoch) AS epoch, count(*) AS n_restorable FROM r GROUP BY run_id
