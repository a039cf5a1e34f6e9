-- Share of stderr records per known container name and UTC hour.
SELECT c.container_name, date_trunc('hour', l.ts) AS hour, count(*) AS n_records,
       count(*) FILTER (WHERE l.stream = 'stderr') AS n_stderr,
       (count(*) FILTER (WHERE l.stream = 'stderr'))::DOUBLE / count(*) AS share
FROM container_logs l JOIN containers c ON l.container_id = c.container_id GROUP BY ALL
