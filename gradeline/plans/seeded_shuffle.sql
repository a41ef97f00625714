-- md5-keyed permutation of the valid rows, seed 10 and salt 0.
WITH classes AS (SELECT label, class_name FROM class_names WHERE dataset = 'flowers'),
valid AS (
  SELECT s.sample_id, c.label,
         [s.sepal_length::FLOAT, s.sepal_width::FLOAT, s.petal_length::FLOAT, s.petal_width::FLOAT] AS features
  FROM flower_samples s JOIN classes c ON s.species = c.class_name
  WHERE s.sample_id IS NOT NULL AND s.sepal_length IS NOT NULL AND s.sepal_width IS NOT NULL
    AND s.petal_length IS NOT NULL AND s.petal_width IS NOT NULL),
keyed AS (SELECT sample_id, ('0x' || substr(md5(concat_ws(':', 10, 0, sample_id)), 1, 15))::BIGINT AS key FROM valid)
SELECT sample_id, key, row_number() OVER (ORDER BY key, sample_id) - 1 AS pos FROM keyed
