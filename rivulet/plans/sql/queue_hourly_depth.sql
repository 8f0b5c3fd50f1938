-- Routed copies and body bytes per queue and hour, default exchange included.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM queue_messages),
b AS (SELECT DISTINCT exchange, exchange_type, routing_key, queue FROM queue_bindings),
r AS (
    SELECT b.queue, m.published_at, m.body FROM m JOIN b ON m.exchange = b.exchange AND m.exchange <> ''
        AND ((b.exchange_type = 'direct' AND m.routing_key = b.routing_key) OR b.exchange_type = 'fanout')
    UNION ALL
    SELECT q.queue, m.published_at, m.body FROM m JOIN (SELECT DISTINCT queue FROM b) q
        ON m.exchange = '' AND m.routing_key = q.queue
)
SELECT queue, to_timestamp(epoch_us(published_at) // 3600000000 * 3600) AS hour_start, count(*) AS messages,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS bytes
FROM r GROUP BY 1, 2
