-- Per (run_id, epoch): loss and seq of the highest-seq epoch_done event.
SELECT run_id, epoch, arg_max_null(loss, seq) AS loss, max(seq) AS seq
FROM run_events WHERE kind = 'epoch_done' GROUP BY run_id, epoch
