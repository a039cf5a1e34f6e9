-- In-use heap minus allocated heap per host and sample.
SELECT DISTINCT host, ts, heap_in_use - heap_alloc AS value FROM runtime_stats
WHERE heap_in_use IS NOT NULL AND heap_alloc IS NOT NULL
