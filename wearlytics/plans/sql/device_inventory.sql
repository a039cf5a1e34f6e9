-- Devices per user with their signals, point counts and first and last times.
WITH cur_acc AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(x_acm ORDER BY source_file, pos) FILTER (WHERE x_acm IS NOT NULL) AS x_acm, last(y_acm ORDER BY source_file, pos) FILTER (WHERE y_acm IS NOT NULL) AS y_acm, last(z_acm ORDER BY source_file, pos) FILTER (WHERE z_acm IS NOT NULL) AS z_acm FROM accelerometer GROUP BY user_id, device_address, ts_ns), cur_gyro AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(x_gyro ORDER BY source_file, pos) FILTER (WHERE x_gyro IS NOT NULL) AS x_gyro, last(y_gyro ORDER BY source_file, pos) FILTER (WHERE y_gyro IS NOT NULL) AS y_gyro, last(z_gyro ORDER BY source_file, pos) FILTER (WHERE z_gyro IS NOT NULL) AS z_gyro FROM gyroscope GROUP BY user_id, device_address, ts_ns), cur_rr AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(rr_ms ORDER BY source_file, pos) FILTER (WHERE rr_ms IS NOT NULL) AS rr_ms FROM rr_intervals GROUP BY user_id, device_address, ts_ns),
p AS (SELECT 'accelerometer' AS s, user_id, device_address, ts FROM cur_acc
      UNION ALL SELECT 'gyroscope', user_id, device_address, ts FROM cur_gyro
      UNION ALL SELECT 'rr', user_id, device_address, ts FROM cur_rr)
SELECT user_id, device_address, list_sort(list_distinct(list(s))) AS signals, count(*) AS n_points,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM p GROUP BY user_id, device_address
