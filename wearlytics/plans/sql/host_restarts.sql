-- Points where a host's cumulative write counter falls back.
WITH p AS (SELECT DISTINCT host, ts, point_req FROM write_stats WHERE point_req IS NOT NULL),
l AS (SELECT host, ts, point_req, lag(point_req) OVER (PARTITION BY host ORDER BY ts) AS prev FROM p)
SELECT host, ts, prev AS prev_point_req, point_req FROM l WHERE point_req < prev
