-- Progress events of each pipeline's latest started run, each id once.
WITH progress AS (
  SELECT id, timestamp, origin.pipeline_id AS pipeline_id, origin.update_id AS update_id,
         origin.flow_name AS flow_name, details
  FROM dq_event_log
  WHERE event_type = 'flow_progress'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
latest AS (
  SELECT origin.pipeline_id AS pipeline_id,
         arg_max(origin.update_id, (timestamp, origin.update_id)) AS update_id,
         max(timestamp) AS started_at
  FROM dq_event_log WHERE event_type = 'create_update'
  GROUP BY origin.pipeline_id
)
SELECT p.id, p.timestamp, p.pipeline_id, p.update_id, p.flow_name, p.details
FROM progress p JOIN latest l ON p.pipeline_id = l.pipeline_id AND p.update_id = l.update_id
