-- One Adam step (b1 0.9, b2 0.999, eps 1e-5) of the default logistic checkpoint.
WITH classes AS (SELECT label, class_name FROM class_names WHERE dataset = 'flowers'),
valid AS (
  SELECT s.sample_id, c.label,
         [s.sepal_length::FLOAT, s.sepal_width::FLOAT, s.petal_length::FLOAT, s.petal_width::FLOAT] AS features
  FROM flower_samples s JOIN classes c ON s.species = c.class_name
  WHERE s.sample_id IS NOT NULL AND s.sepal_length IS NOT NULL AND s.sepal_width IS NOT NULL
    AND s.petal_length IS NOT NULL AND s.petal_width IS NOT NULL),
chosen AS (
  SELECT t.run_id, max(t.epoch) AS epoch FROM checkpoint_tensors t
  JOIN training_runs r ON r.run_id = t.run_id AND r.model = 'logistic'
  GROUP BY t.run_id ORDER BY t.run_id LIMIT 1),
run AS (SELECT r.* FROM training_runs r JOIN chosen USING (run_id)),
model AS (
  SELECT max(CASE WHEN kind = 'w' AND i = 0 THEN value[1]::DOUBLE END) AS w0,
         max(CASE WHEN kind = 'w' AND i = 1 THEN value[1]::DOUBLE END) AS w1,
         max(CASE WHEN kind = 'w' AND i = 2 THEN value[1]::DOUBLE END) AS w2,
         max(CASE WHEN kind = 'w' AND i = 3 THEN value[1]::DOUBLE END) AS w3,
         max(CASE WHEN kind = 'b' THEN value[1]::DOUBLE END) AS b
  FROM checkpoint_tensors t JOIN chosen USING (run_id, epoch) WHERE layer = 0),
scored AS (
  SELECT v.*, (v.features[1]::DOUBLE * m.w0 + v.features[2]::DOUBLE * m.w1 + v.features[3]::DOUBLE * m.w2
               + v.features[4]::DOUBLE * m.w3) + m.b AS z,
         CASE WHEN v.label = (SELECT target FROM run) THEN 1 ELSE 0 END AS y
  FROM valid v, model m),
prob AS (SELECT *, 1 / (1 + exp(-z)) AS p FROM scored),
classified AS (
  SELECT *, CASE WHEN CAST(p AS VARCHAR) IN ('nan', '-nan') THEN 0 WHEN p >= 0.5 THEN 1 ELSE 0 END AS prediction FROM prob),
g AS (
  SELECT avg((p - y) * features[1]::DOUBLE) AS g0, avg((p - y) * features[2]::DOUBLE) AS g1,
         avg((p - y) * features[3]::DOUBLE) AS g2, avg((p - y) * features[4]::DOUBLE) AS g3,
         avg(p - y) AS gb, avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS loss, count(*) AS n
  FROM prob),
grads AS (
  SELECT 'w' AS kind, 0 AS i, g0 AS grad, loss, n FROM g
  UNION ALL SELECT 'w', 1, g1, loss, n FROM g
  UNION ALL SELECT 'w', 2, g2, loss, n FROM g
  UNION ALL SELECT 'w', 3, g3, loss, n FROM g
  UNION ALL SELECT 'b', 0, gb, loss, n FROM g),
params AS (
  SELECT t.kind, t.i, t.value[1]::DOUBLE AS value, t.m[1]::DOUBLE AS m, t.v[1]::DOUBLE AS v, t.step
  FROM checkpoint_tensors t JOIN chosen USING (run_id, epoch) WHERE t.layer = 0),
moved AS (
  SELECT p.kind, p.i, p.value, 0.9 * p.m + 0.1 * g.grad AS m2, 0.999 * p.v + 0.001 * g.grad * g.grad AS v2,
         p.step + 1 AS t
  FROM params p JOIN grads g USING (kind, i))
SELECT kind, i,
       value - (SELECT lr FROM run) * (m2 / (1 - power(0.9, t))) / (sqrt(v2 / (1 - power(0.999, t))) + 1e-5) AS value,
       m2 AS m, v2 AS v, t AS step
FROM moved
