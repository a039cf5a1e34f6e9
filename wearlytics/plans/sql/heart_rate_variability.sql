-- Heart-rate variability over 5-minute windows: successive plausible beats less than 3 s apart form pairs.
WITH cur AS (SELECT user_id, device_address, any_value(ts) AS ts, ts_ns,
       last(rr_ms ORDER BY source_file, pos) FILTER (WHERE rr_ms IS NOT NULL) AS rr_ms,
       last(source_file ORDER BY source_file, pos) AS source_file,
       last(pos ORDER BY source_file, pos) AS pos
FROM rr_intervals GROUP BY user_id, device_address, ts_ns),
b AS (SELECT *, coalesce(rr_ms BETWEEN 300 AND 2000, false) AS valid, lag(rr_ms) OVER w AS before, lag(ts_ns) OVER w AS before_ns
      FROM cur WINDOW w AS (PARTITION BY user_id, device_address ORDER BY ts_ns)),
c AS (SELECT *, CASE WHEN valid AND before BETWEEN 300 AND 2000 AND ts_ns - before_ns < 3000000000 THEN rr_ms - before END AS change FROM b)
SELECT user_id, device_address, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS n_beats, avg(rr_ms) AS mean_rr_ms, stddev_samp(rr_ms) AS sdnn_ms, count(change) AS n_pairs,
       sqrt(avg(change * change)) AS rmssd_ms
FROM c WHERE valid GROUP BY ALL
