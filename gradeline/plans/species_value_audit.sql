-- Distinct species values with exact and trimmed, lower-cased matches.
WITH classes AS (SELECT label, class_name FROM class_names WHERE dataset = 'flowers'),
counts AS (SELECT species, count(*) AS rows FROM flower_samples GROUP BY species)
SELECT c.species, c.rows, e.label AS exact_label, l.label AS loose_label
FROM counts c
LEFT JOIN classes e ON c.species = e.class_name
LEFT JOIN classes l ON lower(trim(c.species)) = lower(trim(l.class_name))
