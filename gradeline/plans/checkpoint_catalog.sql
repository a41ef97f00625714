-- Both metadata shapes read; run and epoch from the row.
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
  FROM p)
SELECT meta_path, run_id, epoch, shape, target_class, seed, lr, target_epochs, epoch_json, parsed FROM cat
