-- Bias and named feature weights of every logistic run by saved epoch.
SELECT t.run_id, t.epoch,
       CASE WHEN t.kind = 'b' THEN 'bias'
            ELSE ['sepal_length', 'sepal_width', 'petal_length', 'petal_width'][t.i + 1] END AS name,
       t.value[1]::DOUBLE AS value
FROM checkpoint_tensors t JOIN training_runs r ON r.run_id = t.run_id AND r.model = 'logistic'
WHERE t.layer = 0 AND (t.kind = 'b' OR t.i BETWEEN 0 AND 3)
