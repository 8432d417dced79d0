-- Failure rates of all runs beside the mean and deviation of the ten runs before.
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
),
sums AS (
  SELECT pipeline_id, update_id, dataset, expectation,
         sum(passed_records)::BIGINT AS passing_records, sum(failed_records)::BIGINT AS failing_records
  FROM flat GROUP BY pipeline_id, update_id, dataset, expectation
),
starts AS (SELECT origin.update_id AS uid, min(timestamp) AS started_at FROM dq_event_log WHERE event_type = 'create_update' GROUP BY origin.update_id),
rates AS (
  SELECT s.pipeline_id, s.update_id, st.started_at, s.dataset, s.expectation, failing_records / (passing_records + failing_records) AS fail_rate
  FROM sums s JOIN starts st ON s.update_id = st.uid
  WHERE passing_records + failing_records > 0
),
compared AS (
  SELECT *, count(*) OVER w AS baseline_runs, avg(fail_rate) OVER w AS baseline_mean, stddev_pop(fail_rate) OVER w AS baseline_sd
  FROM rates
  WINDOW w AS (PARTITION BY pipeline_id, dataset, expectation ORDER BY started_at, update_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT pipeline_id, update_id, started_at, dataset, expectation, fail_rate, baseline_runs, baseline_mean, baseline_sd,
       coalesce(baseline_runs >= 5 AND fail_rate - baseline_mean > 3 * baseline_sd AND fail_rate - baseline_mean > 0.000001, false) AS is_anomaly
FROM compared
