-- All-time accelerometer outliers per user and axis; zero counts are null.
WITH cur_acc AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(x_acm ORDER BY source_file, pos) FILTER (WHERE x_acm IS NOT NULL) AS x_acm, last(y_acm ORDER BY source_file, pos) FILTER (WHERE y_acm IS NOT NULL) AS y_acm, last(z_acm ORDER BY source_file, pos) FILTER (WHERE z_acm IS NOT NULL) AS z_acm FROM accelerometer GROUP BY user_id, device_address, ts_ns),
t AS (SELECT user_id, count(*) FILTER (WHERE x_acm < -2 OR x_acm > 2) AS x,
             count(*) FILTER (WHERE y_acm < -2 OR y_acm > 2) AS y,
             count(*) FILTER (WHERE z_acm < -2 OR z_acm > 2) AS z FROM cur_acc GROUP BY user_id)
SELECT user_id, nullif(x, 0) AS x_outliers, nullif(y, 0) AS y_outliers, nullif(z, 0) AS z_outliers
FROM t WHERE x + y + z > 0
