-- Class name of each usable image.
WITH classes AS (SELECT label, class_name FROM class_names WHERE dataset = 'images'),
p AS (
  SELECT o.*, CASE WHEN starts_with(o.origin, 'file:///data/imgset/') THEN substr(o.origin, 21) END AS path
  FROM image_objects o),
parts AS (
  SELECT p.*, length(path) - length(replace(path, '/', '')) AS depth, split_part(path, '/', 1) AS split,
         split_part(path, '/', 2) AS class_folder, split_part(path, '/', 3) AS file FROM p),
placed AS (
  SELECT parts.*, c.label AS lab,
         coalesce(depth = 2 AND split IN ('train', 'test') AND c.label IS NOT NULL AND length(file) > 0, false) AS well
  FROM parts LEFT JOIN classes c ON c.class_name = parts.class_folder),
judged AS (
  SELECT *, CASE WHEN NOT well THEN 'misplaced' WHEN width = -1 THEN 'undecodable'
                 WHEN height <> 32 OR width <> 32 THEN 'wrong_size'
                 WHEN n_channels NOT IN (1, 3, 4) THEN 'bad_channels' ELSE 'ok' END AS reason,
            CASE WHEN well THEN lab END AS label
  FROM placed)
SELECT j.origin, j.label, c.class_name FROM judged j LEFT JOIN classes c USING (label) WHERE j.reason = 'ok'
