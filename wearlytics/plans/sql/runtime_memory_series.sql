-- Raw memory series of the store hosts, one row per non-null field.
WITH r AS (SELECT DISTINCT * FROM runtime_stats)
SELECT host, ts, f.field, f.value FROM r,
  LATERAL (VALUES ('heap_alloc', heap_alloc), ('heap_sys', heap_sys), ('frees', frees), ('sys_bytes', sys_bytes)) f(field, value)
WHERE f.value IS NOT NULL
