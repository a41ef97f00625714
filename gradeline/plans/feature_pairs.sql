-- One point per row and measure pair i < j, both values present.
WITH pts AS (
  SELECT sample_id, 'sepal_length' AS x_name, 'sepal_width' AS y_name, sepal_length AS x, sepal_width AS y FROM flower_samples
  UNION ALL SELECT sample_id, 'sepal_length', 'petal_length', sepal_length, petal_length FROM flower_samples
  UNION ALL SELECT sample_id, 'sepal_length', 'petal_width', sepal_length, petal_width FROM flower_samples
  UNION ALL SELECT sample_id, 'sepal_width', 'petal_length', sepal_width, petal_length FROM flower_samples
  UNION ALL SELECT sample_id, 'sepal_width', 'petal_width', sepal_width, petal_width FROM flower_samples
  UNION ALL SELECT sample_id, 'petal_length', 'petal_width', petal_length, petal_width FROM flower_samples)
SELECT sample_id, x_name, y_name, x, y FROM pts WHERE x IS NOT NULL AND y IS NOT NULL
