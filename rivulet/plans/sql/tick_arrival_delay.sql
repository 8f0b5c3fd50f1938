-- Arrival delay behind event time per source and arrival minute.
WITH t AS (SELECT DISTINCT spout, seq, operation, "timestamp", arrival FROM number_ticks),
d AS (SELECT spout, arrival, epoch_us(arrival) // 1000 - "timestamp" AS delay_ms FROM t)
SELECT spout, to_timestamp(epoch_us(arrival) // 60000000 * 60) AS minute_start, count(*) AS ticks,
       avg(delay_ms) AS mean_delay_ms, max(delay_ms) AS max_delay_ms,
       count(*) FILTER (WHERE delay_ms > 10000) AS late_ticks
FROM d GROUP BY 1, 2
