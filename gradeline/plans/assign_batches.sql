-- Batches of 16: training reshuffled with salt 1 (epoch 1), validation by sample_id.
WITH classes AS (SELECT label, class_name FROM class_names WHERE dataset = 'flowers'),
valid AS (
  SELECT s.sample_id, c.label,
         [s.sepal_length::FLOAT, s.sepal_width::FLOAT, s.petal_length::FLOAT, s.petal_width::FLOAT] AS features
  FROM flower_samples s JOIN classes c ON s.species = c.class_name
  WHERE s.sample_id IS NOT NULL AND s.sepal_length IS NOT NULL AND s.sepal_width IS NOT NULL
    AND s.petal_length IS NOT NULL AND s.petal_width IS NOT NULL),
keyed AS (
  SELECT v.*, ('0x' || substr(md5(concat_ws(':', 10, 0, v.sample_id)), 1, 15))::BIGINT AS key FROM valid v),
ranked AS (SELECT *, row_number() OVER (ORDER BY key, sample_id) - 1 AS pos, count(*) OVER () AS n FROM keyed),
split AS (SELECT *, CASE WHEN pos < floor(n * 0.8) THEN 'train' ELSE 'val' END AS split FROM ranked),
train AS (
  SELECT sample_id, split, features, label,
         row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws(':', 10, 1, sample_id)), 1, 15))::BIGINT, sample_id) - 1 AS pos
  FROM split WHERE split = 'train'),
val AS (
  SELECT sample_id, split, features, label, row_number() OVER (ORDER BY sample_id) - 1 AS pos
  FROM split WHERE split = 'val'),
batched AS (
  SELECT *, floor(pos / 16)::BIGINT AS batch_id FROM (SELECT * FROM train UNION ALL SELECT * FROM val))
SELECT sample_id, split, pos, batch_id FROM batched
