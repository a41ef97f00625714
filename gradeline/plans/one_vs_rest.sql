-- Valid flower rows crossed with every flowers class as target.
WITH classes AS (SELECT label, class_name FROM class_names WHERE dataset = 'flowers'),
valid AS (
  SELECT s.sample_id, c.label FROM flower_samples s JOIN classes c ON s.species = c.class_name
  WHERE s.sample_id IS NOT NULL AND s.sepal_length IS NOT NULL AND s.sepal_width IS NOT NULL
    AND s.petal_length IS NOT NULL AND s.petal_width IS NOT NULL)
SELECT v.sample_id, t.label AS target, CASE WHEN v.label = t.label THEN 1 ELSE 0 END AS y
FROM valid v, (SELECT DISTINCT label FROM classes) t
