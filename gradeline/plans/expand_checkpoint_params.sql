-- One row per array position of every tensor row.
SELECT run_id, epoch, layer, kind, i, (j - 1)::INTEGER AS j, value[j]::DOUBLE AS value, m[j]::DOUBLE AS m,
       v[j]::DOUBLE AS v, step
FROM (SELECT *, unnest(range(1, len(value) + 1)) AS j FROM checkpoint_tensors)
