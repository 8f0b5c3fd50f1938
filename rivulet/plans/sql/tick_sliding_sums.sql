-- Ticks above 10 in 10 s windows starting every 5 s of event time.
WITH t AS (SELECT DISTINCT spout, seq, operation, "timestamp" FROM number_ticks WHERE operation > 10),
w AS (SELECT "timestamp" // 5000 * 5000 - k * 5000 AS ws, operation FROM t, (VALUES (0), (1)) v(k))
SELECT to_timestamp(ws / 1000.0) AS window_start, to_timestamp((ws + 10000) / 1000.0) AS window_end,
       count(*) AS ticks, sum(operation)::BIGINT AS total
FROM w GROUP BY ws
