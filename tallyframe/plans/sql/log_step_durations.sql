-- Attempts at each step of the log: every start looks up the step's next row, every end the row before it.
WITH events AS (
  SELECT log_id, dag_id, regexp_replace(task_id, '_(start|end)$', '') AS step, operation_start_time AT TIME ZONE 'UTC' AS s, operation_end_time AT TIME ZONE 'UTC' AS e FROM dag_logs),
timed AS (SELECT * FROM events WHERE s IS NOT NULL OR e IS NOT NULL),
neighbours AS (
  SELECT a.log_id, min(b.log_id) FILTER (b.log_id > a.log_id) AS following, max(b.log_id) FILTER (b.log_id < a.log_id) AS preceding
  FROM timed a JOIN timed b USING (dag_id, step) GROUP BY a.log_id),
pairs AS (
  SELECT a.*, f.log_id AS f_id, f.s AS f_s, f.e AS f_e, p.s IS NOT NULL AND p.e IS NULL AS started_before
  FROM timed a JOIN neighbours n USING (log_id) LEFT JOIN timed f ON f.log_id = following LEFT JOIN timed p ON p.log_id = preceding)
SELECT dag_id, step, s AS started_at, f_e AS ended_at, epoch_us(f_e) / 1e6 - epoch_us(s) / 1e6 AS duration_seconds, 'finished' AS status, log_id AS start_log_id, f_id AS end_log_id
FROM pairs WHERE e IS NULL AND f_s IS NULL AND f_e IS NOT NULL
UNION ALL
SELECT dag_id, step, s, NULL, NULL, CASE WHEN f_e IS NULL AND f_s <= s + INTERVAL 12 HOUR THEN 'retried' ELSE 'unfinished' END, log_id, NULL
FROM pairs WHERE e IS NULL AND NOT (f_s IS NULL AND f_e IS NOT NULL)
UNION ALL
SELECT dag_id, step, NULL, e, NULL, 'lost start', NULL, log_id FROM pairs WHERE s IS NULL AND NOT coalesce(started_before, false)
UNION ALL
SELECT dag_id, step, s, e, epoch_us(e) / 1e6 - epoch_us(s) / 1e6, 'finished', log_id, NULL FROM pairs WHERE s IS NOT NULL AND e IS NOT NULL
UNION ALL
SELECT dag_id, step, NULL, NULL, NULL, 'no time', log_id, NULL FROM events WHERE s IS NULL AND e IS NULL
