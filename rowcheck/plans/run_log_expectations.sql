-- One row per logged expectation result, each event once.
WITH progress AS (
  SELECT id, timestamp, origin.pipeline_id AS pipeline_id, origin.update_id AS update_id,
         origin.flow_name AS flow_name, details
  FROM dq_event_log
  WHERE event_type = 'flow_progress'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
results AS (
  SELECT id, timestamp, pipeline_id, update_id, unnest(from_json(json_extract(details, '$.flow_progress.data_quality.expectations'), '[{"name":"VARCHAR","dataset":"VARCHAR","passed_records":"BIGINT","failed_records":"BIGINT"}]')) AS e
  FROM progress
  WHERE details IS NOT NULL AND json_valid(details) AND json_type(json_extract(details, '$.flow_progress.data_quality.expectations')) = 'ARRAY'
),
flat AS (
  SELECT id, timestamp, pipeline_id, update_id, e.dataset AS dataset, e.name AS expectation,
         e.passed_records AS passed_records, e.failed_records AS failed_records
  FROM results
)
SELECT * FROM flat
