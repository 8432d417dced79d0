-- How many runs each pipeline started.
SELECT origin.pipeline_id AS pipeline_id, count(DISTINCT origin.update_id) AS runs
FROM dq_event_log WHERE event_type = 'create_update' GROUP BY 1
