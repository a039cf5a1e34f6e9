-- Daily coverage, outliers and 5-second energy windows per user.
WITH cur_acc AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(x_acm ORDER BY source_file, pos) FILTER (WHERE x_acm IS NOT NULL) AS x_acm, last(y_acm ORDER BY source_file, pos) FILTER (WHERE y_acm IS NOT NULL) AS y_acm, last(z_acm ORDER BY source_file, pos) FILTER (WHERE z_acm IS NOT NULL) AS z_acm FROM accelerometer GROUP BY user_id, device_address, ts_ns), cur_gyro AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(x_gyro ORDER BY source_file, pos) FILTER (WHERE x_gyro IS NOT NULL) AS x_gyro, last(y_gyro ORDER BY source_file, pos) FILTER (WHERE y_gyro IS NOT NULL) AS y_gyro, last(z_gyro ORDER BY source_file, pos) FILTER (WHERE z_gyro IS NOT NULL) AS z_gyro FROM gyroscope GROUP BY user_id, device_address, ts_ns), cur_rr AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(rr_ms ORDER BY source_file, pos) FILTER (WHERE rr_ms IS NOT NULL) AS rr_ms FROM rr_intervals GROUP BY user_id, device_address, ts_ns), steps AS (SELECT user_id, ts_ns, gap_ns, step FROM (SELECT user_id, ts_ns, ts_ns - lag(ts_ns) OVER w AS gap_ns, sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2 + (z - lag(z) OVER w) ^ 2) AS step FROM (SELECT user_id, device_address, ts_ns, last(x_acm ORDER BY source_file, pos) FILTER (WHERE x_acm IS NOT NULL) AS x, last(y_acm ORDER BY source_file, pos) FILTER (WHERE y_acm IS NOT NULL) AS y, last(z_acm ORDER BY source_file, pos) FILTER (WHERE z_acm IS NOT NULL) AS z, last(source_file ORDER BY source_file, pos) AS source_file, last(pos ORDER BY source_file, pos) AS pos FROM accelerometer GROUP BY user_id, device_address, ts_ns) c WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts_ns, device_address, source_file, pos)) s WHERE gap_ns < 500000000), e5 AS (SELECT user_id, ts_ns // 5000000000 AS b, count(*) AS n, sum(step) AS e FROM steps GROUP BY ALL HAVING count(*) > 200), e60 AS (SELECT user_id, ts_ns // 60000000000 AS b, count(*) AS n, sum(step) AS e FROM steps GROUP BY ALL HAVING count(*) > 2000),
u AS (SELECT user_id, CAST(ts AS DATE) AS day, 0 AS rv, 0 AS ro, 0 AS a, 0 AS ao, 0 AS g FROM cur_acc
      UNION SELECT user_id, CAST(ts AS DATE), 0, 0, 0, 0, 0 FROM cur_gyro
      UNION SELECT user_id, CAST(ts AS DATE), 0, 0, 0, 0, 0 FROM cur_rr),
r AS (SELECT user_id, CAST(ts AS DATE) AS day, count(rr_ms) AS rv, count(*) FILTER (WHERE rr_ms < 300 OR rr_ms > 2000) AS ro FROM cur_rr GROUP BY ALL),
a AS (SELECT user_id, CAST(ts AS DATE) AS day,
             count(*) FILTER (WHERE x_acm IS NOT NULL AND y_acm IS NOT NULL AND z_acm IS NOT NULL) AS a,
             count(*) FILTER (WHERE x_acm < -2 OR x_acm > 2 OR y_acm < -2 OR y_acm > 2 OR z_acm < -2 OR z_acm > 2) AS ao
      FROM cur_acc GROUP BY ALL),
g AS (SELECT user_id, CAST(ts AS DATE) AS day, count(*) FILTER (WHERE x_gyro IS NOT NULL AND y_gyro IS NOT NULL AND z_gyro IS NOT NULL) AS g FROM cur_gyro GROUP BY ALL),
e AS (SELECT user_id, CAST(make_timestamp(b * 5000000) AS DATE) AS day, count(*) AS n FROM e5 GROUP BY ALL),
d AS (SELECT DISTINCT user_id, day FROM u)
SELECT d.user_id, d.day, coalesce(r.rv, 0) AS rr_values, coalesce(r.ro, 0) AS rr_outliers,
       coalesce(a.a, 0) AS acc_samples, coalesce(a.ao, 0) AS acc_outliers, coalesce(g.g, 0) AS gyro_samples,
       coalesce(e.n, 0) AS energy_windows_5s
FROM d LEFT JOIN r USING (user_id, day) LEFT JOIN a USING (user_id, day) LEFT JOIN g USING (user_id, day)
LEFT JOIN e USING (user_id, day)
