-- Rule firings when each held reading is re-evaluated every whole second until the next one (or day end).
WITH m AS (
    SELECT DISTINCT ON (message_id) message_id, sender, published_at, decode(body) AS txt
    FROM queue_messages WHERE exchange = '' AND routing_key = 'temperature'
), v AS (
    SELECT message_id, sender, published_at, TRY_CAST(txt AS INTEGER) AS t FROM m
    WHERE regexp_full_match(txt, '-?[0-9]+') AND TRY_CAST(txt AS INTEGER) IS NOT NULL
), n AS (
    SELECT *, lead(published_at) OVER (PARTITION BY sender ORDER BY published_at, message_id) AS nx FROM v
), h AS (
    SELECT sender, t, greatest(coalesce(epoch_us(nx) // 1000000,
                                        epoch_us(TIMESTAMPTZ '2026-03-03 00:00:00+00') // 1000000)
                               - epoch_us(published_at) // 1000000, 0) AS held
    FROM n
), rules AS (
    SELECT * FROM (VALUES ('Exercise'), ('Sequence'), ('Parallel')) r(action)
)
SELECT sender, action, sum(held)::BIGINT AS firings
FROM h JOIN rules ON (action = 'Exercise' AND t > 25) OR (action = 'Sequence' AND t <= 15)
                  OR (action = 'Parallel' AND t > 15)
GROUP BY sender, action HAVING sum(held) > 0
