-- All-time heartbeat outliers per user.
WITH cur_rr AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns, last(rr_ms ORDER BY source_file, pos) FILTER (WHERE rr_ms IS NOT NULL) AS rr_ms FROM rr_intervals GROUP BY user_id, device_address, ts_ns)
SELECT user_id, count(*) AS n_outliers FROM cur_rr WHERE rr_ms < 300 OR rr_ms > 2000 GROUP BY user_id
