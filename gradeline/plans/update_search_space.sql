-- Smoothed value frequencies among the 10 best evaluated trials.
WITH t AS (
  SELECT trial_id, accuracy,
         CASE WHEN layers IS NULL OR len(layers) = 0 THEN ['conv2d'] ELSE layers END AS layers,
         coalesce(kernel_size, 3) AS kernel_size, coalesce(channel_size, 64) AS channel_size,
         coalesce(learning_rate, 0.001) AS learning_rate, coalesce(batch_size, 64) AS batch_size, optimizer
  FROM search_trials),
top AS (SELECT * FROM t WHERE accuracy IS NOT NULL ORDER BY accuracy DESC, trial_id LIMIT 10),
long AS (
  SELECT 'kernel_size' AS dimension, kernel_size::VARCHAR AS value FROM top
  UNION ALL SELECT 'channel_size', channel_size::VARCHAR FROM top
  UNION ALL SELECT 'batch_size', batch_size::VARCHAR FROM top
  UNION ALL SELECT 'optimizer', optimizer FROM top
  UNION ALL SELECT 'layers', unnest(layers) FROM top),
c AS (SELECT dimension, value, count(*) AS n FROM long GROUP BY dimension, value),
v AS (SELECT DISTINCT dimension, value FROM search_space WHERE dimension <> 'learning_rate'),
j AS (SELECT v.dimension, v.value, coalesce(c.n, 0) AS count FROM v LEFT JOIN c USING (dimension, value))
SELECT dimension, value, count,
       (count + 1)::DOUBLE / (sum(count) OVER (PARTITION BY dimension) + count(*) OVER (PARTITION BY dimension)) AS weight
FROM j
