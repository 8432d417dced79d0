-- NULL, NaN and present values per trip column.
SELECT 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL)::BIGINT AS null_rows, 0::BIGINT AS nan_rows, (count(*) - count(*) FILTER (WHERE trip_id IS NULL) - 0)::BIGINT AS present_rows FROM taxi_trips
UNION ALL
SELECT 'tpep_pickup_datetime' AS column_name, count(*) FILTER (WHERE tpep_pickup_datetime IS NULL)::BIGINT AS null_rows, 0::BIGINT AS nan_rows, (count(*) - count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) - 0)::BIGINT AS present_rows FROM taxi_trips
UNION ALL
SELECT 'tpep_dropoff_datetime' AS column_name, count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL)::BIGINT AS null_rows, 0::BIGINT AS nan_rows, (count(*) - count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) - 0)::BIGINT AS present_rows FROM taxi_trips
UNION ALL
SELECT 'trip_distance' AS column_name, count(*) FILTER (WHERE trip_distance IS NULL)::BIGINT AS null_rows, 0::BIGINT AS nan_rows, (count(*) - count(*) FILTER (WHERE trip_distance IS NULL) - 0)::BIGINT AS present_rows FROM taxi_trips
UNION ALL
SELECT 'fare_amount' AS column_name, count(*) FILTER (WHERE fare_amount IS NULL)::BIGINT AS null_rows, count(*) FILTER (WHERE isnan(fare_amount))::BIGINT AS nan_rows, (count(*) - count(*) FILTER (WHERE fare_amount IS NULL) - count(*) FILTER (WHERE isnan(fare_amount)))::BIGINT AS present_rows FROM taxi_trips
UNION ALL
SELECT 'pickup_zip' AS column_name, count(*) FILTER (WHERE pickup_zip IS NULL)::BIGINT AS null_rows, 0::BIGINT AS nan_rows, (count(*) - count(*) FILTER (WHERE pickup_zip IS NULL) - 0)::BIGINT AS present_rows FROM taxi_trips
UNION ALL
SELECT 'dropoff_zip' AS column_name, count(*) FILTER (WHERE dropoff_zip IS NULL)::BIGINT AS null_rows, 0::BIGINT AS nan_rows, (count(*) - count(*) FILTER (WHERE dropoff_zip IS NULL) - 0)::BIGINT AS present_rows FROM taxi_trips
UNION ALL
SELECT 'driver' AS column_name, count(*) FILTER (WHERE driver IS NULL)::BIGINT AS null_rows, 0::BIGINT AS nan_rows, (count(*) - count(*) FILTER (WHERE driver IS NULL) - 0)::BIGINT AS present_rows FROM taxi_trips
UNION ALL
SELECT 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL)::BIGINT AS null_rows, 0::BIGINT AS nan_rows, (count(*) - count(*) FILTER (WHERE ingested_at IS NULL) - 0)::BIGINT AS present_rows FROM taxi_trips
