-- Records equal in topic, partition, key, value and time at two or more offsets.
WITH r AS (SELECT DISTINCT topic, partition, "offset", key, value, "timestamp" FROM topic_records)
SELECT topic, partition, min("offset") AS first_offset, count(*) AS copies, decode(key) AS key
FROM r GROUP BY topic, partition, key, value, "timestamp" HAVING count(*) >= 2
