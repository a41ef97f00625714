-- Relative path, depth, top folder, extension and size of every file.
WITH p AS (SELECT substr(origin, 21) AS path, data FROM image_objects),
q AS (SELECT path, data, string_split(path, '/')[-1] AS name FROM p)
SELECT path, (length(path) - length(replace(path, '/', '')))::INTEGER AS depth, split_part(path, '/', 1) AS top,
       CASE WHEN strpos(name, '.') > 0 THEN lower(string_split(name, '.')[-1]) ELSE '' END AS extension,
       octet_length(data) AS bytes
FROM q
