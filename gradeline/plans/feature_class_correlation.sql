-- Pearson correlation of each measure with the class index over valid rows without NaN.
WITH classes AS (SELECT label, class_name FROM class_names WHERE dataset = 'flowers'),
valid AS (
  SELECT s.sample_id, c.label, s.sepal_length::FLOAT::DOUBLE AS sepal_length,
         s.sepal_width::FLOAT::DOUBLE AS sepal_width, s.petal_length::FLOAT::DOUBLE AS petal_length,
         s.petal_width::FLOAT::DOUBLE AS petal_width
  FROM flower_samples s JOIN classes c ON s.species = c.class_name
  WHERE s.sample_id IS NOT NULL AND s.sepal_length IS NOT NULL AND s.sepal_width IS NOT NULL
    AND s.petal_length IS NOT NULL AND s.petal_width IS NOT NULL
    AND CAST(s.sepal_length AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(s.sepal_width AS VARCHAR) NOT IN ('nan', '-nan')
    AND CAST(s.petal_length AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(s.petal_width AS VARCHAR) NOT IN ('nan', '-nan')),
long AS (
  UNPIVOT valid ON sepal_length, sepal_width, petal_length, petal_width INTO NAME measure VALUE value)
SELECT measure, count(*) AS n,
       CASE WHEN var_pop(value) > 0 AND var_pop(label::DOUBLE) > 0
            THEN covar_pop(value, label::DOUBLE) / sqrt(var_pop(value) * var_pop(label::DOUBLE)) END AS correlation
FROM long GROUP BY measure
