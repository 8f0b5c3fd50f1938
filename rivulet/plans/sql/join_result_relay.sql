-- The flagship join results as JSON array lines [key, sum_left, sum_right].
WITH r AS (
    SELECT DISTINCT partition, "offset", "timestamp", value FROM topic_records WHERE topic = 'numbers-in'
), t AS (
    SELECT "timestamp", trim(decode(value), ' ' || chr(9) || chr(10) || chr(13)) AS txt FROM r WHERE value IS NOT NULL
), j AS (
    SELECT "timestamp", CASE WHEN json_valid(txt) AND right(txt, 1) = '}' THEN txt END AS js FROM t
), v AS (
    SELECT "timestamp", TRY_CAST(json_extract_string(js, '$.number') AS BIGINT) AS n
    FROM j
    WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.number') IN ('BIGINT', 'UBIGINT')
), k AS (
    SELECT "timestamp", n FROM v WHERE n BETWEEN -2147483648 AND 2147483647 AND n > 10
), l AS (
    SELECT epoch_us("timestamp") // 5000000 * 5000 AS ls, sum(n)::BIGINT AS sum_left FROM k GROUP BY 1
), rt AS (
    SELECT epoch_us("timestamp") // 10000000 * 10000 AS rs, sum(n)::BIGINT AS sum_right FROM k GROUP BY 1
), lk AS (
    SELECT ls, sum_left, 'key' || (CAST('0x' || substr(md5('a:' || ls), 1, 8) AS BIGINT) % 5 + 1) AS key FROM l
), rk AS (
    SELECT rs, sum_right, 'key' || (CAST('0x' || substr(md5('b:' || rs), 1, 8) AS BIGINT) % 5 + 1) AS key FROM rt
)
SELECT '["' || lk.key || '",' || sum_left || ',' || sum_right || ']' AS line
FROM lk JOIN rk ON lk.key = rk.key AND ls // 10000 * 10000 = rs
