-- Every user in any signal table.
SELECT user_id FROM accelerometer UNION SELECT user_id FROM gyroscope UNION SELECT user_id FROM rr_intervals
