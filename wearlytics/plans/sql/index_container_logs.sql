-- Records, first and last time per daily shipper index.
SELECT beat || '-' || version || '-' || strftime(ts, '%Y.%m.%d') AS index_name, count(*) AS n_records,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM container_logs GROUP BY ALL
