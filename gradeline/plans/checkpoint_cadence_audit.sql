-- Expected against present checkpoints of saving runs, and extra ones.
WITH s AS (SELECT run_id, model, epochs FROM training_runs WHERE save_checkpoints),
exp AS (
  SELECT s.run_id, e.epoch FROM s, LATERAL (SELECT unnest(range(1, s.epochs + 1)) AS epoch) e
  WHERE s.model = 'logistic' OR e.epoch = 1 OR e.epoch % 5 = 0),
have AS (SELECT DISTINCT run_id, epoch FROM checkpoint_meta)
SELECT s.run_id,
       (SELECT count(*) FROM exp x WHERE x.run_id = s.run_id) AS expected,
       (SELECT count(*) FROM exp x JOIN have h USING (run_id, epoch) WHERE x.run_id = s.run_id) AS present,
       (SELECT count(*) FROM exp x WHERE x.run_id = s.run_id)
         - (SELECT count(*) FROM exp x JOIN have h USING (run_id, epoch) WHERE x.run_id = s.run_id) AS missing,
       (SELECT count(*) FROM have h WHERE h.run_id = s.run_id
          AND NOT EXISTS (SELECT 1 FROM exp x WHERE x.run_id = h.run_id AND x.epoch = h.epoch)) AS extra
FROM s
