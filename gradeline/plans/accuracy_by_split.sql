-- Accuracy in percent on the run-seeded train and validation splits.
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
keyed AS (
  SELECT c.*, ('0x' || substr(md5(concat_ws(':', (SELECT seed::VARCHAR FROM run), 0, c.sample_id)), 1, 15))::BIGINT AS key
  FROM classified c),
ranked AS (SELECT *, row_number() OVER (ORDER BY key, sample_id) - 1 AS pos, count(*) OVER () AS n FROM keyed),
split AS (SELECT *, CASE WHEN pos < floor(n * 0.8) THEN 'train' ELSE 'val' END AS split FROM ranked),
names AS (SELECT 'train' AS split UNION ALL SELECT 'val')
SELECT s.split, count(x.sample_id) AS n, count(x.sample_id) FILTER (WHERE x.prediction = x.y) AS correct,
       CASE WHEN count(x.sample_id) > 0
            THEN 100.0 * count(x.sample_id) FILTER (WHERE x.prediction = x.y) / count(x.sample_id) END AS accuracy
FROM names s LEFT JOIN split x ON x.split = s.split GROUP BY s.split
