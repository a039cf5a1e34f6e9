-- Files landed more than once with byte-identical bodies.
WITH g AS (SELECT body, arg_min(file_name, (landed_at, file_name)) AS first_file, list(file_name) AS names, count(*) AS n
           FROM upload_files GROUP BY body HAVING count(*) >= 2)
SELECT first_file, list_sort(list_filter(names, lambda x: x <> first_file)) AS copies, n AS n_files FROM g
