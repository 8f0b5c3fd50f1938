-- Missing sequence numbers between consecutive distinct values per source.
WITH s AS (SELECT DISTINCT spout, seq FROM number_ticks),
n AS (SELECT spout, seq, lead(seq) OVER (PARTITION BY spout ORDER BY seq) AS nx FROM s)
SELECT spout, seq + 1 AS gap_from, nx - 1 AS gap_to, nx - seq - 1 AS missing FROM n WHERE nx - seq > 1
