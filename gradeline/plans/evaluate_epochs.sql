-- Accuracy and mean loss of each saved epoch of the default logistic run, on both splits.
WITH classes AS (SELECT label, class_name FROM class_names WHERE dataset = 'flowers'),
valid AS (
  SELECT s.sample_id, c.label,
         [s.sepal_length::FLOAT, s.sepal_width::FLOAT, s.petal_length::FLOAT, s.petal_width::FLOAT] AS features
  FROM flower_samples s JOIN classes c ON s.species = c.class_name
  WHERE s.sample_id IS NOT NULL AND s.sepal_length IS NOT NULL AND s.sepal_width IS NOT NULL
    AND s.petal_length IS NOT NULL AND s.petal_width IS NOT NULL),
chosen AS (
  SELECT t.run_id FROM checkpoint_tensors t
  JOIN training_runs r ON r.run_id = t.run_id AND r.model = 'logistic'
  GROUP BY t.run_id ORDER BY t.run_id LIMIT 1),
run AS (SELECT r.* FROM training_runs r JOIN chosen USING (run_id)),
models AS (
  SELECT epoch,
         max(CASE WHEN kind = 'w' AND i = 0 THEN value[1]::DOUBLE END) AS w0,
         max(CASE WHEN kind = 'w' AND i = 1 THEN value[1]::DOUBLE END) AS w1,
         max(CASE WHEN kind = 'w' AND i = 2 THEN value[1]::DOUBLE END) AS w2,
         max(CASE WHEN kind = 'w' AND i = 3 THEN value[1]::DOUBLE END) AS w3,
         max(CASE WHEN kind = 'b' THEN value[1]::DOUBLE END) AS b
  FROM checkpoint_tensors t JOIN chosen USING (run_id)
  WHERE layer = 0 GROUP BY epoch HAVING epoch % (SELECT eval_every FROM run) = 0),
keyed AS (
  SELECT v.*, ('0x' || substr(md5(concat_ws(':', (SELECT seed::VARCHAR FROM run), 0, v.sample_id)), 1, 15))::BIGINT AS key
  FROM valid v),
ranked AS (SELECT *, row_number() OVER (ORDER BY key, sample_id) - 1 AS pos, count(*) OVER () AS n FROM keyed),
split AS (SELECT *, CASE WHEN pos < floor(n * 0.8) THEN 'train' ELSE 'val' END AS split,
                 CASE WHEN label = (SELECT target FROM run) THEN 1 ELSE 0 END AS y FROM ranked),
scored AS (
  SELECT m.epoch, s.split, s.y, (s.features[1]::DOUBLE * m.w0 + s.features[2]::DOUBLE * m.w1
         + s.features[3]::DOUBLE * m.w2 + s.features[4]::DOUBLE * m.w3) + m.b AS z
  FROM split s, models m),
judged AS (
  SELECT *, 1 / (1 + exp(-z)) AS p FROM scored)
SELECT epoch, split, count(*) AS n,
       100.0 * count(*) FILTER (WHERE (CASE WHEN CAST(p AS VARCHAR) IN ('nan', '-nan') THEN 0 WHEN p >= 0.5 THEN 1 ELSE 0 END) = y) / count(*) AS accuracy,
       avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS loss
FROM judged GROUP BY epoch, split
