-- Groups of rows equal in species and measures, nulls and NaNs grouping together.
SELECT min(sample_id) AS first_id, count(*) AS n, list(sample_id ORDER BY sample_id) AS sample_ids,
       species, sepal_length, sepal_width, petal_length, petal_width
FROM flower_samples
GROUP BY species, sepal_length, sepal_width, petal_length, petal_width
HAVING count(*) >= 2
