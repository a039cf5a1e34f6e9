-- Pause nanoseconds per second between consecutive points of each host.
WITH p AS (SELECT DISTINCT host, ts, pause_total_ns FROM runtime_stats WHERE pause_total_ns IS NOT NULL),
l AS (SELECT host, ts, pause_total_ns, lag(pause_total_ns) OVER w AS pv, lag(ts) OVER w AS pt FROM p
      WINDOW w AS (PARTITION BY host ORDER BY ts))
SELECT host, ts, (pause_total_ns - pv) / ((epoch_us(ts) - epoch_us(pt)) / 1e6) AS rate FROM l WHERE pt IS NOT NULL
