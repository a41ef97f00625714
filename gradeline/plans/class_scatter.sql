-- Pair points of valid rows with class name and whether the class is target 0.
WITH classes AS (SELECT label, class_name FROM class_names WHERE dataset = 'flowers'),
valid AS (
  SELECT s.sample_id, c.label, c.class_name, s.sepal_length::FLOAT::DOUBLE AS sl,
         s.sepal_width::FLOAT::DOUBLE AS sw, s.petal_length::FLOAT::DOUBLE AS pl, s.petal_width::FLOAT::DOUBLE AS pw
  FROM flower_samples s JOIN classes c ON s.species = c.class_name
  WHERE s.sample_id IS NOT NULL AND s.sepal_length IS NOT NULL AND s.sepal_width IS NOT NULL
    AND s.petal_length IS NOT NULL AND s.petal_width IS NOT NULL),
pts AS (
  SELECT sample_id, class_name, label, 'sepal_length' AS x_name, 'sepal_width' AS y_name, sl AS x, sw AS y FROM valid
  UNION ALL SELECT sample_id, class_name, label, 'sepal_length', 'petal_length', sl, pl FROM valid
  UNION ALL SELECT sample_id, class_name, label, 'sepal_length', 'petal_width', sl, pw FROM valid
  UNION ALL SELECT sample_id, class_name, label, 'sepal_width', 'petal_length', sw, pl FROM valid
  UNION ALL SELECT sample_id, class_name, label, 'sepal_width', 'petal_width', sw, pw FROM valid
  UNION ALL SELECT sample_id, class_name, label, 'petal_length', 'petal_width', pl, pw FROM valid)
SELECT sample_id, class_name, label = 0 AS is_target, x_name, y_name, x, y FROM pts
