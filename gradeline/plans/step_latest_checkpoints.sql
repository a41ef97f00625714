-- One step (b1 0.9, b2 0.999, eps 1e-5, AdamW decay 1e-4) of each logistic run's latest complete checkpoint.
WITH examples AS (
  SELECT c.label, [s.sepal_length::FLOAT, s.sepal_width::FLOAT, s.petal_length::FLOAT, s.petal_width::FLOAT, 1.0::FLOAT] AS x
  FROM flower_samples s JOIN class_names c ON c.dataset = 'flowers' AND s.species = c.class_name
  WHERE s.sepal_length IS NOT NULL AND s.sepal_width IS NOT NULL AND s.petal_length IS NOT NULL AND s.petal_width IS NOT NULL
    AND CAST(s.sepal_length + s.sepal_width + s.petal_length + s.petal_width AS VARCHAR) NOT IN ('nan', '-nan')),
saved AS (
  SELECT run_id, epoch, kind, t.i, t.value[1]::DOUBLE AS value, t.m[1]::DOUBLE AS m, t.v[1]::DOUBLE AS v, t.step,
         CASE WHEN kind = 'b' THEN 5 ELSE t.i + 1 END AS place, r.lr, r.optimizer, r.target
  FROM checkpoint_tensors t JOIN training_runs r USING (run_id)
  WHERE r.model = 'logistic' AND r.target IS NOT NULL AND layer = 0
    AND ((kind = 'w' AND t.i BETWEEN 0 AND 3) OR (kind = 'b' AND t.i = 0))),
complete AS (SELECT run_id, epoch FROM saved GROUP BY run_id, epoch HAVING count(DISTINCT place) = 5),
params AS (
  SELECT s.* FROM saved s JOIN (SELECT run_id, max(epoch) AS epoch FROM complete GROUP BY run_id) USING (run_id, epoch)),
units AS (SELECT run_id, target, list(value ORDER BY place) AS unit FROM params GROUP BY run_id, target),
scored AS (
  SELECT run_id, x, list_dot_product(x::DOUBLE[], unit) AS z, (label = target)::INT AS y FROM examples, units),
grads AS (
  SELECT run_id, place, avg((1 / (1 + exp(-z)) - y) * x[place]::DOUBLE) AS g,
         avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS loss
  FROM scored, range(1, 6) p(place) GROUP BY run_id, place),
moved AS (
  SELECT p.*, g.g, g.loss, p.step + 1 AS t, 0.9 * m + 0.1 * g AS m2, 0.999 * v + 0.001 * g * g AS v2
  FROM params p JOIN grads g USING (run_id, place))
SELECT run_id, epoch, kind, i,
       CASE WHEN optimizer = 'sgd' THEN value - lr * g
            ELSE value * CASE WHEN optimizer = 'adamw' THEN 1 - 0.0001 * lr ELSE 1 END
                 - lr * (m2 / (1 - power(0.9, t))) / (sqrt(v2 / (1 - power(0.999, t))) + 1e-5) END AS value,
       CASE WHEN optimizer = 'sgd' THEN m ELSE m2 END AS m, CASE WHEN optimizer = 'sgd' THEN v ELSE v2 END AS v, t AS step, loss
FROM moved
