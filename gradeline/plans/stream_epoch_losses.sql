-- Distinct epoch_done events.
SELECT DISTINCT run_id, seq, epoch, loss, ts FROM run_events WHERE kind = 'epoch_done'
