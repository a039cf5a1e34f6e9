-- Heartbeat file names grouped by the exact prefix before the first underscore.
SELECT split_part(file_name, '_', 1) AS user_prefix, list_sort(list(file_name)) AS files, count(*) AS n_files
FROM upload_files WHERE contains(file_name, 'RrInterval') GROUP BY ALL
