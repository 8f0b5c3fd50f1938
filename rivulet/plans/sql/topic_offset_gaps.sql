-- Missing offset ranges per topic partition.
WITH s AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nx FROM s)
SELECT topic, partition, "offset" + 1 AS gap_from, nx - 1 AS gap_to, nx - "offset" - 1 AS missing
FROM n WHERE nx - "offset" > 1
