-- The forecasts of one queue (direct: exact key; fan-out: any key), decoded.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM queue_messages WHERE exchange <> ''),
b AS (SELECT DISTINCT exchange, exchange_type, routing_key, queue FROM queue_bindings),
r AS (
    SELECT b.queue, m.message_id, m.sender, m.published_at, decode(m.body) AS txt
    FROM m JOIN b ON m.exchange = b.exchange
        AND ((b.exchange_type = 'direct' AND m.routing_key = b.routing_key) OR b.exchange_type = 'fanout')
), d AS (
    SELECT *, CASE WHEN json_valid(txt) AND right(trim(txt), 1) = '}' THEN txt END AS js FROM r
), o AS (
    SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM d
)
SELECT queue, message_id, sender, published_at,
       CASE WHEN json_type(obj, '$.weather') = 'VARCHAR' THEN json_extract_string(obj, '$.weather') END AS weather,
       CASE WHEN json_type(obj, '$.degrees') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN TRY_CAST(json_extract_string(obj, '$.degrees') AS DOUBLE) END AS degrees
FROM o
WHERE queue = 'forecasts-main'
