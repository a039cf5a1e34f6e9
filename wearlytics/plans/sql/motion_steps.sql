-- Kept motion steps: successive complete current samples per user, in
-- (ts_ns, device_address, source_file, pos) order, less than 0.5 s apart.
WITH cur AS (
  SELECT user_id, device_address, ts_ns,
         last(x_acm ORDER BY source_file, pos) FILTER (WHERE x_acm IS NOT NULL) AS x,
         last(y_acm ORDER BY source_file, pos) FILTER (WHERE y_acm IS NOT NULL) AS y,
         last(z_acm ORDER BY source_file, pos) FILTER (WHERE z_acm IS NOT NULL) AS z,
         last(source_file ORDER BY source_file, pos) AS source_file,
         last(pos ORDER BY source_file, pos) AS pos
  FROM accelerometer GROUP BY user_id, device_address, ts_ns
), seq AS (
  SELECT *,
         ts_ns - lag(ts_ns) OVER w AS gap_ns,
         sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2 + (z - lag(z) OVER w) ^ 2) AS step
  FROM cur WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts_ns, device_address, source_file, pos)
)
SELECT user_id, device_address, ts_ns, make_timestamp(ts_ns // 1000) AS ts, gap_ns, step
FROM seq WHERE gap_ns < 500000000
