-- Daily kept steps and the seconds they cover per user.
WITH steps AS (SELECT user_id, ts_ns, gap_ns, step FROM (SELECT user_id, ts_ns, ts_ns - lag(ts_ns) OVER w AS gap_ns, sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2 + (z - lag(z) OVER w) ^ 2) AS step FROM (SELECT user_id, device_address, ts_ns, last(x_acm ORDER BY source_file, pos) FILTER (WHERE x_acm IS NOT NULL) AS x, last(y_acm ORDER BY source_file, pos) FILTER (WHERE y_acm IS NOT NULL) AS y, last(z_acm ORDER BY source_file, pos) FILTER (WHERE z_acm IS NOT NULL) AS z, last(source_file ORDER BY source_file, pos) AS source_file, last(pos ORDER BY source_file, pos) AS pos FROM accelerometer GROUP BY user_id, device_address, ts_ns) c WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts_ns, device_address, source_file, pos)) s WHERE gap_ns < 500000000)
SELECT user_id, CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day, count(*) AS n_steps,
       sum(gap_ns)::DOUBLE / 1e9 AS wear_seconds
FROM steps GROUP BY ALL
