-- Accuracy by value of each setting and of the layer count.
WITH t AS (
  SELECT trial_id, accuracy,
         CASE WHEN layers IS NULL OR len(layers) = 0 THEN ['conv2d'] ELSE layers END AS layers,
         coalesce(kernel_size, 3) AS kernel_size, coalesce(channel_size, 64) AS channel_size,
         coalesce(learning_rate, 0.001) AS learning_rate, coalesce(batch_size, 64) AS batch_size, optimizer
  FROM search_trials),
e AS (SELECT * FROM t WHERE accuracy IS NOT NULL),
long AS (
  SELECT 'kernel_size' AS dimension, kernel_size::VARCHAR AS value, accuracy FROM e
  UNION ALL SELECT 'channel_size', channel_size::VARCHAR, accuracy FROM e
  UNION ALL SELECT 'batch_size', batch_size::VARCHAR, accuracy FROM e
  UNION ALL SELECT 'optimizer', optimizer, accuracy FROM e
  UNION ALL SELECT 'depth', len(layers)::VARCHAR, accuracy FROM e)
SELECT dimension, value, count(*) AS trials, avg(accuracy) AS mean_accuracy, max(accuracy) AS max_accuracy
FROM long GROUP BY dimension, value
