-- One node per role: the smallest hash bucket of 'pick:' + name, ties by name.
WITH n AS (
    SELECT attrs['role'] AS role, name, CAST('0x' || substr(md5('pick:' || name), 1, 8) AS BIGINT) AS b FROM nodes
)
SELECT role, name FROM n QUALIFY row_number() OVER (PARTITION BY role ORDER BY b, name) = 1
