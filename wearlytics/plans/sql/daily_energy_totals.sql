-- Daily count and sum of published energy windows of each width per user.
WITH steps AS (SELECT user_id, ts_ns, gap_ns, step FROM (SELECT user_id, ts_ns, ts_ns - lag(ts_ns) OVER w AS gap_ns, sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2 + (z - lag(z) OVER w) ^ 2) AS step FROM (SELECT user_id, device_address, ts_ns, last(x_acm ORDER BY source_file, pos) FILTER (WHERE x_acm IS NOT NULL) AS x, last(y_acm ORDER BY source_file, pos) FILTER (WHERE y_acm IS NOT NULL) AS y, last(z_acm ORDER BY source_file, pos) FILTER (WHERE z_acm IS NOT NULL) AS z, last(source_file ORDER BY source_file, pos) AS source_file, last(pos ORDER BY source_file, pos) AS pos FROM accelerometer GROUP BY user_id, device_address, ts_ns) c WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts_ns, device_address, source_file, pos)) s WHERE gap_ns < 500000000), e5 AS (SELECT user_id, ts_ns // 5000000000 AS b, count(*) AS n, sum(step) AS e FROM steps GROUP BY ALL HAVING count(*) > 200), e60 AS (SELECT user_id, ts_ns // 60000000000 AS b, count(*) AS n, sum(step) AS e FROM steps GROUP BY ALL HAVING count(*) > 2000),
w AS (SELECT user_id, CAST(make_timestamp(b * 5000000) AS DATE) AS day, '5s' AS width, e FROM e5
      UNION ALL SELECT user_id, CAST(make_timestamp(b * 60000000) AS DATE), '1min', e FROM e60)
SELECT user_id, day, count(*) FILTER (WHERE width = '5s') AS n_windows_5s,
       coalesce(sum(e) FILTER (WHERE width = '5s'), 0.0) AS energy_5s,
       count(*) FILTER (WHERE width = '1min') AS n_windows_1min,
       coalesce(sum(e) FILTER (WHERE width = '1min'), 0.0) AS energy_1min
FROM w GROUP BY user_id, day
