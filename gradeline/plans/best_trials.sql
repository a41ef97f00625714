-- The best evaluated trial with defaults applied.
WITH t AS (
  SELECT trial_id, accuracy,
         CASE WHEN layers IS NULL OR len(layers) = 0 THEN ['conv2d'] ELSE layers END AS layers,
         coalesce(kernel_size, 3) AS kernel_size, coalesce(channel_size, 64) AS channel_size,
         coalesce(learning_rate, 0.001) AS learning_rate, coalesce(batch_size, 64) AS batch_size, optimizer
  FROM search_trials)
SELECT (row_number() OVER (ORDER BY accuracy DESC, trial_id))::INTEGER AS rank, trial_id, accuracy, layers,
       kernel_size, channel_size, learning_rate, batch_size, optimizer
FROM t WHERE accuracy IS NOT NULL ORDER BY accuracy DESC, trial_id LIMIT 1
