-- Flat events of the pipeline with the most log rows.
WITH p AS (
  SELECT origin.pipeline_id AS pipeline_id FROM dq_event_log GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT id, timestamp, event_type, level, origin.pipeline_id AS pipeline_id, origin.update_id AS update_id,
       origin.flow_name AS flow_name, details
FROM dq_event_log WHERE origin.pipeline_id = (SELECT pipeline_id FROM p)
