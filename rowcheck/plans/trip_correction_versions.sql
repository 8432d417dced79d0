-- Trip ids delivered in more than one distinct version.
WITH v AS (SELECT DISTINCT * FROM taxi_trips),
d AS (SELECT trip_id, count(*) AS deliveries FROM taxi_trips GROUP BY trip_id)
SELECT v.trip_id, count(*)::BIGINT AS versions, any_value(d.deliveries)::BIGINT AS deliveries,
       min(v.ingested_at) AS first_arrival, max(v.ingested_at) AS last_arrival
FROM v JOIN d ON v.trip_id = d.trip_id
GROUP BY v.trip_id HAVING count(*) >= 2
