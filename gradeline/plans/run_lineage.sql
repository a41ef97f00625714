-- Root run and depth along parent links; runs on a cycle get nulls.
WITH RECURSIVE edges AS (
  SELECT r.run_id, p.run_id AS parent FROM training_runs r LEFT JOIN training_runs p ON r.parent_run_id = p.run_id),
walk(run_id, cur, depth) AS (
  SELECT run_id, run_id, 0 FROM edges
  UNION ALL
  SELECT w.run_id, e.parent, w.depth + 1 FROM walk w JOIN edges e ON e.run_id = w.cur
  WHERE e.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM training_runs)),
ends AS (
  SELECT w.run_id, w.cur, w.depth FROM walk w JOIN edges e ON e.run_id = w.cur WHERE e.parent IS NULL)
SELECT e.run_id, n.cur AS root_run_id, n.depth::INTEGER AS depth FROM edges e LEFT JOIN ends n USING (run_id)
