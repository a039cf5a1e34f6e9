-- Heartbeat and accelerometer outlier totals side by side per user.
WITH cur_acc AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(x_acm ORDER BY source_file, pos) FILTER (WHERE x_acm IS NOT NULL) AS x_acm, last(y_acm ORDER BY source_file, pos) FILTER (WHERE y_acm IS NOT NULL) AS y_acm, last(z_acm ORDER BY source_file, pos) FILTER (WHERE z_acm IS NOT NULL) AS z_acm FROM accelerometer GROUP BY user_id, device_address, ts_ns), cur_rr AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(rr_ms ORDER BY source_file, pos) FILTER (WHERE rr_ms IS NOT NULL) AS rr_ms FROM rr_intervals GROUP BY user_id, device_address, ts_ns),
r AS (SELECT user_id, count(*) AS n FROM cur_rr WHERE rr_ms < 300 OR rr_ms > 2000 GROUP BY user_id),
t AS (SELECT user_id, count(*) FILTER (WHERE x_acm < -2 OR x_acm > 2) AS x,
             count(*) FILTER (WHERE y_acm < -2 OR y_acm > 2) AS y,
             count(*) FILTER (WHERE z_acm < -2 OR z_acm > 2) AS z FROM cur_acc GROUP BY user_id),
a AS (SELECT user_id, nullif(x, 0) AS x, nullif(y, 0) AS y, nullif(z, 0) AS z FROM t WHERE x + y + z > 0)
SELECT coalesce(r.user_id, a.user_id) AS user_id, r.n AS rr_outliers, a.x AS x_acm_outliers,
       a.y AS y_acm_outliers, a.z AS z_acm_outliers
FROM r FULL OUTER JOIN a ON r.user_id = a.user_id
