-- Average and peak CPU and memory per container over 5-minute windows.
WITH s AS (SELECT DISTINCT * FROM container_metrics), n AS (SELECT s.*, coalesce(s.container_name, c.container_name) AS name FROM s LEFT JOIN containers c ON s.container_id = c.container_id), a AS (SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS window_start, name AS container_name, avg(cpu_pct) FILTER (WHERE metricset = 'cpu') AS avg_cpu_pct, max(cpu_pct) FILTER (WHERE metricset = 'cpu') AS max_cpu_pct, avg(memory_bytes) FILTER (WHERE metricset = 'memory') AS avg_memory_bytes, max(memory_bytes) FILTER (WHERE metricset = 'memory') AS max_memory_bytes FROM n WHERE name IS NOT NULL GROUP BY ALL)
SELECT * FROM a WHERE avg_cpu_pct IS NOT NULL OR avg_memory_bytes IS NOT NULL
