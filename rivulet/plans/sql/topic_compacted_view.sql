-- Latest device note per key (largest offset per partition, then later time, then larger partition); tombstones delete.
WITH r AS (
    SELECT DISTINCT partition, "offset", key, value, "timestamp" FROM topic_records
    WHERE topic = 'device-notes' AND key IS NOT NULL
), lp AS (
    SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY key, partition ORDER BY "offset" DESC) = 1
), lk AS (
    SELECT * FROM lp QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC) = 1
)
SELECT decode(key) AS key, decode(value) AS value, partition, "offset", "timestamp" FROM lk WHERE value IS NOT NULL
