-- Every checkpoint key with has_meta, has_tensors, parsed, seed_matches and its first problem.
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
m AS (SELECT run_id, epoch, bool_or(parsed) AS parsed, arg_max(seed, meta_path) FILTER (WHERE parsed) AS seed
      FROM cat GROUP BY run_id, epoch),
t AS (SELECT DISTINCT run_id, epoch FROM checkpoint_tensors),
k AS (SELECT run_id, epoch FROM m UNION SELECT run_id, epoch FROM t),
j AS (
  SELECT k.run_id, k.epoch, m.run_id IS NOT NULL AS has_meta, t.run_id IS NOT NULL AS has_tensors,
         m.parsed AS parsed, r.run_id IS NOT NULL AS has_run,
         CASE WHEN m.run_id IS NOT NULL AND m.parsed AND r.run_id IS NOT NULL AND m.seed IS NOT NULL
              THEN m.seed = r.seed::DECIMAL(20,0) END AS seed_matches
  FROM k LEFT JOIN m USING (run_id, epoch) LEFT JOIN t USING (run_id, epoch)
  LEFT JOIN training_runs r ON r.run_id = k.run_id)
SELECT run_id, epoch, has_meta, has_tensors, CASE WHEN has_meta THEN parsed END AS parsed, seed_matches,
       CASE WHEN NOT has_tensors THEN 'no_tensors' WHEN NOT has_meta THEN 'no_meta'
            WHEN NOT parsed THEN 'unparsable' WHEN seed_matches = false THEN 'seed_mismatch'
            WHEN NOT has_run THEN 'no_run' END AS problem
FROM j
