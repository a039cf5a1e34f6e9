-- Distinct container ids per 5-minute window.
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS window_start, count(DISTINCT container_id) AS n_containers
FROM container_metrics GROUP BY ALL
