-- Sum of the write-error field over all rows, copies counted once.
SELECT CAST(sum(write_error) AS BIGINT) AS total FROM (SELECT DISTINCT * FROM write_stats)
