-- Ticks below the watermark (largest event time of strictly earlier arrivals minus 10 s).
WITH t AS (
    SELECT DISTINCT spout, seq, "timestamp", arrival FROM number_ticks
), w AS (
    SELECT *, max("timestamp") OVER (ORDER BY epoch_us(arrival) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM t
)
SELECT spout, seq, "timestamp", arrival, seen - 10000 AS watermark_ms, seen - 10000 - "timestamp" AS behind_ms
FROM w WHERE seen IS NOT NULL AND "timestamp" < seen - 10000
