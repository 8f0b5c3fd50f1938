-- 1 s event-time sums and 500 ms arrival sums of ticks above 10, three keys, paired per 5 s join window.
WITH t AS (
    SELECT DISTINCT spout, seq, operation, "timestamp", arrival FROM number_ticks WHERE operation > 10
), l AS (
    SELECT "timestamp" // 1000 * 1000 AS ls, sum(operation)::BIGINT AS sum_left FROM t GROUP BY 1
), r AS (
    SELECT epoch_us(arrival) // 500000 * 500 AS rs, sum(operation)::BIGINT AS sum_right FROM t GROUP BY 1
), lk AS (
    SELECT *, 'key' || (CAST('0x' || substr(md5('a:' || ls), 1, 8) AS BIGINT) % 3 + 1) AS key FROM l
), rk AS (
    SELECT *, 'key' || (CAST('0x' || substr(md5('b:' || rs), 1, 8) AS BIGINT) % 3 + 1) AS key FROM r
)
SELECT to_timestamp(ls // 5000 * 5 ) AS window_start, lk.key, to_timestamp(ls / 1000.0) AS left_start, sum_left,
       to_timestamp(rs / 1000.0) AS right_start, sum_right
FROM lk JOIN rk ON lk.key = rk.key AND ls // 5000 = rs // 5000
