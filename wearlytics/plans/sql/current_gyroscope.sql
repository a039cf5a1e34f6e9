-- Current gyroscope points: per key, each field from its latest non-null write.
SELECT user_id, device_address, any_value(ts) AS ts, ts_ns,
       last(x_gyro ORDER BY source_file, pos) FILTER (WHERE x_gyro IS NOT NULL) AS x_gyro,
       last(y_gyro ORDER BY source_file, pos) FILTER (WHERE y_gyro IS NOT NULL) AS y_gyro,
       last(z_gyro ORDER BY source_file, pos) FILTER (WHERE z_gyro IS NOT NULL) AS z_gyro,
       last(source_file ORDER BY source_file, pos) AS source_file,
       last(pos ORDER BY source_file, pos) AS pos
FROM gyroscope GROUP BY user_id, device_address, ts_ns
