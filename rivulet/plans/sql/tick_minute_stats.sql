-- Per source and event-time minute: ticks, null operations, sum, min, max and mean.
WITH t AS (SELECT DISTINCT spout, seq, operation, "timestamp" FROM number_ticks)
SELECT spout, to_timestamp("timestamp" // 60000 * 60) AS minute_start, count(*) AS ticks,
       count(*) FILTER (WHERE operation IS NULL) AS nulls, sum(operation)::BIGINT AS total,
       min(operation) AS min_op, max(operation) AS max_op, avg(operation) AS mean_op
FROM t GROUP BY spout, "timestamp" // 60000
