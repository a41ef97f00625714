-- Distinct error events with the first line of their message.
SELECT DISTINCT run_id, seq, ts, epoch, message, regexp_extract(message, '^([^\r\n]*)', 1) AS first_line
FROM run_events WHERE kind = 'error'
