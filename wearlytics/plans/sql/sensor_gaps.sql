-- Accelerometer dropouts of half a second or more per user and device.
WITH cur_acc AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(x_acm ORDER BY source_file, pos) FILTER (WHERE x_acm IS NOT NULL) AS x_acm, last(y_acm ORDER BY source_file, pos) FILTER (WHERE y_acm IS NOT NULL) AS y_acm, last(z_acm ORDER BY source_file, pos) FILTER (WHERE z_acm IS NOT NULL) AS z_acm FROM accelerometer GROUP BY user_id, device_address, ts_ns),
s AS (SELECT user_id, device_address, ts_ns, lag(ts_ns) OVER (PARTITION BY user_id, device_address ORDER BY ts_ns) AS p FROM cur_acc)
SELECT user_id, device_address, p AS gap_start_ns, ts_ns AS gap_end_ns, make_timestamp(p // 1000) AS gap_start,
       make_timestamp(ts_ns // 1000) AS gap_end, ts_ns - p AS gap_ns
FROM s WHERE ts_ns - p >= 500000000
