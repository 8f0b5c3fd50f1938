-- 10 s (left) and 5 s (right) arrival sums of ticks above 10, five keys, paired when both windows end together.
WITH t AS (
    SELECT DISTINCT spout, seq, operation, arrival FROM number_ticks WHERE operation > 10
), l AS (
    SELECT epoch_us(arrival) // 10000000 * 10000 AS ls, sum(operation)::BIGINT AS sum_left FROM t GROUP BY 1
), r AS (
    SELECT epoch_us(arrival) // 5000000 * 5000 AS rs, sum(operation)::BIGINT AS sum_right FROM t GROUP BY 1
), lk AS (
    SELECT *, 'key' || (CAST('0x' || substr(md5('a:' || ls), 1, 8) AS BIGINT) % 5 + 1) AS key FROM l
), rk AS (
    SELECT *, 'key' || (CAST('0x' || substr(md5('b:' || rs), 1, 8) AS BIGINT) % 5 + 1) AS key FROM r
)
SELECT to_timestamp((ls + 10000 - 500) / 1000.0) AS slot_start, lk.key, sum_left, sum_right
FROM lk JOIN rk ON lk.key = rk.key AND ls + 10000 = rs + 5000
