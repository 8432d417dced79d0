-- Each pipeline's most recently started run.
WITH latest AS (
  SELECT origin.pipeline_id AS pipeline_id,
         arg_max(origin.update_id, (timestamp, origin.update_id)) AS update_id,
         max(timestamp) AS started_at
  FROM dq_event_log WHERE event_type = 'create_update'
  GROUP BY origin.pipeline_id
)
SELECT pipeline_id, update_id, started_at FROM latest
