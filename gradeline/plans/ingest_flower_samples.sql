-- Every flower row with its label and status.
WITH classes AS (SELECT label, class_name FROM class_names WHERE dataset = 'flowers')
SELECT s.sample_id, s.sepal_length, s.sepal_width, s.petal_length, s.petal_width, s.species,
       CASE WHEN s.sample_id IS NULL OR s.sepal_length IS NULL OR s.sepal_width IS NULL OR s.petal_length IS NULL
                 OR s.petal_width IS NULL OR s.species IS NULL OR c.label IS NULL THEN NULL ELSE c.label END AS label,
       CASE WHEN s.sample_id IS NULL OR s.sepal_length IS NULL OR s.sepal_width IS NULL OR s.petal_length IS NULL
                 OR s.petal_width IS NULL OR s.species IS NULL THEN 'null_value'
            WHEN c.label IS NULL THEN 'unknown_class' ELSE 'ok' END AS status
FROM flower_samples s LEFT JOIN classes c ON s.species = c.class_name
