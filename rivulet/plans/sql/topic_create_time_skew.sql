-- Per topic and key: create-time records earlier than a lower offset's time, and the largest lag.
WITH r AS (
    SELECT DISTINCT topic, partition, "offset", key, "timestamp" FROM topic_records WHERE timestampType = 0
), w AS (
    SELECT *, max(epoch_us("timestamp")) OVER (
        PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM r
)
SELECT topic, decode(key) AS key, count(*) AS lagging, max((seen - epoch_us("timestamp")) // 1000) AS max_lag_ms
FROM w WHERE epoch_us("timestamp") < seen GROUP BY 1, 2
