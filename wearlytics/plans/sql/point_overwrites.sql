-- Keys written more than once, and keys whose writes disagree, per signal and user.
WITH k AS (
  SELECT 'accelerometer' AS signal, user_id, device_address, ts_ns, count(*) AS n,
         count(DISTINCT struct_pack(a := x_acm, b := y_acm, c := z_acm, d := sensibility)) AS v
  FROM accelerometer GROUP BY ALL
  UNION ALL
  SELECT 'gyroscope', user_id, device_address, ts_ns, count(*),
         count(DISTINCT struct_pack(a := x_gyro, b := y_gyro, c := z_gyro))
  FROM gyroscope GROUP BY ALL
  UNION ALL
  SELECT 'rr', user_id, device_address, ts_ns, count(*), count(DISTINCT struct_pack(a := rr_ms))
  FROM rr_intervals GROUP BY ALL
)
SELECT signal, user_id, count(*) AS n_keys, count(*) FILTER (WHERE n >= 2) AS n_rewritten,
       count(*) FILTER (WHERE v > 1) AS n_conflicting
FROM k GROUP BY signal, user_id
