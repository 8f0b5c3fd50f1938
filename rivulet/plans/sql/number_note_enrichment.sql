-- Every valid number with the latest note of its key at or before its time.
WITH r AS (
    SELECT DISTINCT partition, "offset", "timestamp", key, value FROM topic_records WHERE topic = 'numbers-in'
), t AS (
    SELECT *, trim(decode(value), ' ' || chr(9) || chr(10) || chr(13)) AS txt FROM r WHERE value IS NOT NULL
), j AS (
    SELECT *, CASE WHEN json_valid(txt) AND right(txt, 1) = '}' THEN txt END AS js FROM t
), v AS (
    SELECT *, TRY_CAST(json_extract_string(js, '$.number') AS BIGINT) AS n FROM j
    WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.number') IN ('BIGINT', 'UBIGINT')
), k AS (
    SELECT * FROM v WHERE n BETWEEN -2147483648 AND 2147483647
), notes AS (
    SELECT key, "timestamp", value FROM topic_records WHERE topic = 'device-notes' AND key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key, "timestamp" ORDER BY "offset" DESC, partition DESC) = 1
)
SELECT k.partition, k."offset", decode(k.key) AS key, k.n::INTEGER AS number, k."timestamp", decode(notes.value) AS note,
       CASE WHEN notes.value IS NOT NULL THEN notes."timestamp" END AS noted_at
FROM k ASOF LEFT JOIN notes ON k.key = notes.key AND k."timestamp" >= notes."timestamp"
