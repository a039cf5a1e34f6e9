-- Current heartbeat points: per key, rr_ms from its latest non-null write.
SELECT user_id, device_address, any_value(ts) AS ts, ts_ns,
       last(rr_ms ORDER BY source_file, pos) FILTER (WHERE rr_ms IS NOT NULL) AS rr_ms,
       last(source_file ORDER BY source_file, pos) AS source_file,
       last(pos ORDER BY source_file, pos) AS pos
FROM rr_intervals GROUP BY user_id, device_address, ts_ns
