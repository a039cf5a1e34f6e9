-- Container log records with their container's name, image and labels.
SELECT l.ts, l.container_id, l.stream, l.message, l.beat, l.version, c.container_name, c.image, c.labels
FROM container_logs l LEFT JOIN containers c ON l.container_id = c.container_id
