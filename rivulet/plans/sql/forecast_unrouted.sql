-- Forecast messages that no binding routes anywhere.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM queue_messages WHERE exchange <> ''),
b AS (SELECT DISTINCT exchange, exchange_type, routing_key, queue FROM queue_bindings)
SELECT message_id, exchange, routing_key, sender FROM m
WHERE NOT EXISTS (
    SELECT 1 FROM b WHERE m.exchange = b.exchange
        AND ((b.exchange_type = 'direct' AND m.routing_key = b.routing_key) OR b.exchange_type = 'fanout'))
