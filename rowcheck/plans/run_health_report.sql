-- Per run: start, completion, declared expectations, and those among them without any reported count.
WITH events AS (
  SELECT origin.pipeline_id AS pipeline_id, origin.update_id AS update_id, timestamp, event_type,
         CASE WHEN json_valid(details) THEN details::JSON END AS d
  FROM dq_event_log WHERE origin.pipeline_id IS NOT NULL AND origin.update_id IS NOT NULL
),
declared AS (
  SELECT DISTINCT pipeline_id, update_id, d->>'$.flow_definition.output_dataset' AS dataset, unnest(d->'$.flow_definition.expectations[*]')->>'$.name' AS name
  FROM events WHERE event_type = 'flow_definition'
),
reported AS (
  SELECT pipeline_id, update_id, e->>'$.dataset' AS dataset, e->>'$.name' AS name
  FROM (SELECT pipeline_id, update_id, unnest(d->'$.flow_progress.data_quality.expectations[*]') AS e FROM events WHERE event_type = 'flow_progress')
  WHERE e->>'$.passed_records' IS NOT NULL OR e->>'$.failed_records' IS NOT NULL
),
counts AS (
  SELECT pipeline_id, update_id, count(*)::BIGINT AS declared,
         count(*) FILTER ((pipeline_id, update_id, dataset, name) NOT IN (SELECT (pipeline_id, update_id, dataset, name) FROM reported WHERE dataset IS NOT NULL AND name IS NOT NULL))::BIGINT AS silent
  FROM declared WHERE dataset IS NOT NULL AND name IS NOT NULL GROUP BY ALL
)
SELECT e.pipeline_id, e.update_id, min(timestamp) FILTER (event_type = 'create_update') AS started_at,
       max(timestamp) FILTER (event_type = 'update_progress' AND d->>'$.update_progress.state' = 'COMPLETED') AS completed_at,
       coalesce(any_value(declared), 0) AS declared_expectations, coalesce(any_value(silent), 0) AS silent_expectations
FROM events e LEFT JOIN counts USING (pipeline_id, update_id) GROUP BY e.pipeline_id, e.update_id
