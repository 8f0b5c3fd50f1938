-- Records, tombstones and value bytes per topic, key and hour.
WITH r AS (SELECT DISTINCT topic, partition, "offset", key, value, "timestamp" FROM topic_records)
SELECT topic, decode(key) AS key, to_timestamp(epoch_us("timestamp") // 3600000000 * 3600) AS hour_start,
       count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM r GROUP BY 1, 2, 3
