-- Every record of the log once, key and value as text.
SELECT DISTINCT topic, partition, "offset", decode(key) AS key, decode(value) AS value, "timestamp", timestampType
FROM topic_records
