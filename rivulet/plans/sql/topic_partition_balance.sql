-- Per topic partition: records, share of the topic, top key and its share.
WITH r AS (SELECT DISTINCT topic, partition, "offset", key FROM topic_records),
pk AS (SELECT topic, partition, key, count(*) AS n FROM r GROUP BY ALL),
p AS (SELECT topic, partition, sum(n) AS records FROM pk GROUP BY ALL),
top AS (
    SELECT topic, partition, key, n,
           row_number() OVER (PARTITION BY topic, partition ORDER BY n DESC, key ASC) AS rn
    FROM pk WHERE key IS NOT NULL
)
SELECT p.topic, p.partition, p.records::BIGINT AS records,
       p.records / sum(p.records) OVER (PARTITION BY p.topic) AS share,
       decode(top.key) AS top_key, coalesce(top.n / p.records, 0.0) AS top_key_share
FROM p LEFT JOIN top ON p.topic = top.topic AND p.partition = top.partition AND top.rn = 1
