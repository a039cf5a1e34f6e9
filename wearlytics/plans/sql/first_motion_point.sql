-- Earliest accelerometer point with an x value per user.
WITH cur_acc AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(x_acm ORDER BY source_file, pos) FILTER (WHERE x_acm IS NOT NULL) AS x_acm, last(y_acm ORDER BY source_file, pos) FILTER (WHERE y_acm IS NOT NULL) AS y_acm, last(z_acm ORDER BY source_file, pos) FILTER (WHERE z_acm IS NOT NULL) AS z_acm FROM accelerometer GROUP BY user_id, device_address, ts_ns)
SELECT user_id, arg_min(ts, (ts_ns, device_address)) AS first_ts, min(ts_ns) AS first_ts_ns,
       arg_min(x_acm, (ts_ns, device_address)) AS x_acm
FROM cur_acc WHERE x_acm IS NOT NULL GROUP BY user_id
