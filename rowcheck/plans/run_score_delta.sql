-- Failure rates of each pipeline's latest run and the run started just before it.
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
starts AS (
  SELECT origin.pipeline_id AS pipeline_id, origin.update_id AS uid, timestamp AS ts
  FROM dq_event_log WHERE event_type = 'create_update'
),
l AS (SELECT pipeline_id, arg_max(uid, (ts, uid)) AS uid, max((ts, uid)) AS k FROM starts GROUP BY pipeline_id),
q AS (
  SELECT s.pipeline_id, arg_max(s.uid, (s.ts, s.uid)) AS uid
  FROM starts s JOIN l ON s.pipeline_id = l.pipeline_id
  WHERE (s.ts, s.uid) < l.k AND s.uid != l.uid
  GROUP BY s.pipeline_id
),
runs AS (SELECT l.pipeline_id, l.uid AS latest_update_id, q.uid AS previous_update_id FROM l LEFT JOIN q ON l.pipeline_id = q.pipeline_id),
rates AS (
  SELECT update_id, dataset, expectation,
         CASE WHEN passing_records + failing_records != 0 THEN failing_records / (passing_records + failing_records) END AS rate
  FROM sums
),
lr AS (SELECT r.pipeline_id, x.dataset, x.expectation, x.rate FROM rates x JOIN runs r ON x.update_id = r.latest_update_id),
qr AS (SELECT r.pipeline_id, x.dataset, x.expectation, x.rate FROM rates x JOIN runs r ON x.update_id = r.previous_update_id),
b AS (
  SELECT coalesce(lr.pipeline_id, qr.pipeline_id) AS pipeline_id, coalesce(lr.dataset, qr.dataset) AS dataset,
         coalesce(lr.expectation, qr.expectation) AS expectation, lr.rate AS latest_fail_rate, qr.rate AS previous_fail_rate
  FROM lr FULL OUTER JOIN qr ON lr.pipeline_id IS NOT DISTINCT FROM qr.pipeline_id
   AND lr.dataset IS NOT DISTINCT FROM qr.dataset AND lr.expectation IS NOT DISTINCT FROM qr.expectation
)
SELECT b.pipeline_id, b.dataset, b.expectation, r.latest_update_id, r.previous_update_id,
       b.latest_fail_rate::DOUBLE AS latest_fail_rate, b.previous_fail_rate::DOUBLE AS previous_fail_rate,
       (b.latest_fail_rate - b.previous_fail_rate)::DOUBLE AS delta
FROM b JOIN runs r ON b.pipeline_id = r.pipeline_id
