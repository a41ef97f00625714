-- Exact-name lookup of the species in the flowers dictionary.
SELECT s.sample_id, s.species, c.label
FROM flower_samples s
LEFT JOIN (SELECT label, class_name FROM class_names WHERE dataset = 'flowers') c
  ON s.species = c.class_name
