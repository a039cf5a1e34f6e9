-- Daily non-null counts per user and signal field over current points.
WITH cur_acc AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(x_acm ORDER BY source_file, pos) FILTER (WHERE x_acm IS NOT NULL) AS x_acm, last(y_acm ORDER BY source_file, pos) FILTER (WHERE y_acm IS NOT NULL) AS y_acm, last(z_acm ORDER BY source_file, pos) FILTER (WHERE z_acm IS NOT NULL) AS z_acm FROM accelerometer GROUP BY user_id, device_address, ts_ns), cur_gyro AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(x_gyro ORDER BY source_file, pos) FILTER (WHERE x_gyro IS NOT NULL) AS x_gyro, last(y_gyro ORDER BY source_file, pos) FILTER (WHERE y_gyro IS NOT NULL) AS y_gyro, last(z_gyro ORDER BY source_file, pos) FILTER (WHERE z_gyro IS NOT NULL) AS z_gyro FROM gyroscope GROUP BY user_id, device_address, ts_ns), cur_rr AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(rr_ms ORDER BY source_file, pos) FILTER (WHERE rr_ms IS NOT NULL) AS rr_ms FROM rr_intervals GROUP BY user_id, device_address, ts_ns),
v AS (SELECT user_id, CAST(ts AS DATE) AS day, f.field, f.v FROM cur_acc,
        LATERAL (VALUES ('x_acm', x_acm), ('y_acm', y_acm), ('z_acm', z_acm)) f(field, v)
      UNION ALL SELECT user_id, CAST(ts AS DATE), f.field, f.v FROM cur_gyro,
        LATERAL (VALUES ('x_gyro', x_gyro), ('y_gyro', y_gyro), ('z_gyro', z_gyro)) f(field, v)
      UNION ALL SELECT user_id, CAST(ts AS DATE), 'rr_ms', rr_ms FROM cur_rr)
SELECT user_id, day, field, count(v) AS n FROM v GROUP BY ALL HAVING count(v) > 0
