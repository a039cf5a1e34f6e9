-- Balanced write chunks of at most 5000 heartbeat points per user.
WITH cur_rr AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(rr_ms ORDER BY source_file, pos) FILTER (WHERE rr_ms IS NOT NULL) AS rr_ms FROM rr_intervals GROUP BY user_id, device_address, ts_ns),
r AS (SELECT user_id, ts_ns, row_number() OVER (PARTITION BY user_id ORDER BY ts_ns, device_address) - 1 AS j,
             count(*) OVER (PARTITION BY user_id) AS n FROM cur_rr),
k AS (SELECT *, CAST(ceil(n / 5000.0) AS BIGINT) AS k FROM r),
q AS (SELECT *, n // k AS q, n % k AS rem FROM k),
c AS (SELECT *, CASE WHEN j < rem * (q + 1) THEN j // (q + 1) ELSE rem + (j - rem * (q + 1)) // q END AS chunk FROM q)
SELECT user_id, CAST(chunk AS INTEGER) AS chunk, count(*) AS n_rows, min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns
FROM c GROUP BY user_id, chunk
