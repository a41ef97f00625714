-- Flower rows with no null in any of the six columns.
SELECT sample_id, sepal_length, sepal_width, petal_length, petal_width, species
FROM flower_samples
WHERE sample_id IS NOT NULL AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
  AND petal_length IS NOT NULL AND petal_width IS NOT NULL AND species IS NOT NULL
