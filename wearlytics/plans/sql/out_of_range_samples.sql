-- Every current value strictly outside its range.
WITH cur_acc AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(x_acm ORDER BY source_file, pos) FILTER (WHERE x_acm IS NOT NULL) AS x_acm, last(y_acm ORDER BY source_file, pos) FILTER (WHERE y_acm IS NOT NULL) AS y_acm, last(z_acm ORDER BY source_file, pos) FILTER (WHERE z_acm IS NOT NULL) AS z_acm FROM accelerometer GROUP BY user_id, device_address, ts_ns), cur_gyro AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(x_gyro ORDER BY source_file, pos) FILTER (WHERE x_gyro IS NOT NULL) AS x_gyro, last(y_gyro ORDER BY source_file, pos) FILTER (WHERE y_gyro IS NOT NULL) AS y_gyro, last(z_gyro ORDER BY source_file, pos) FILTER (WHERE z_gyro IS NOT NULL) AS z_gyro FROM gyroscope GROUP BY user_id, device_address, ts_ns), cur_rr AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(rr_ms ORDER BY source_file, pos) FILTER (WHERE rr_ms IS NOT NULL) AS rr_ms FROM rr_intervals GROUP BY user_id, device_address, ts_ns),
v AS (SELECT 'accelerometer' AS signal, user_id, device_address, ts_ns, ts, f.field, f.v, f.lo, f.hi FROM cur_acc,
        LATERAL (VALUES ('x_acm', x_acm, -2.0, 2.0), ('y_acm', y_acm, -2.0, 2.0), ('z_acm', z_acm, -2.0, 2.0)) f(field, v, lo, hi)
      UNION ALL SELECT 'gyroscope', user_id, device_address, ts_ns, ts, f.field, f.v, f.lo, f.hi FROM cur_gyro,
        LATERAL (VALUES ('x_gyro', x_gyro, -500.0, 500.0), ('y_gyro', y_gyro, -500.0, 500.0), ('z_gyro', z_gyro, -500.0, 500.0)) f(field, v, lo, hi)
      UNION ALL SELECT 'rr', user_id, device_address, ts_ns, ts, 'rr_ms', rr_ms, 300.0, 2000.0 FROM cur_rr)
SELECT signal, user_id, device_address, ts_ns, ts, field, v AS value FROM v WHERE v < lo OR v > hi
