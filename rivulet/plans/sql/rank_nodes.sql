-- Position of each node within its role by numeric rank (nulls last), then name.
WITH n AS (
    SELECT name, attrs['role'] AS role,
           CASE WHEN regexp_full_match(attrs['rank'], '[0-9]+') THEN TRY_CAST(attrs['rank'] AS INTEGER) END AS rank
    FROM nodes
)
SELECT role, name, rank,
       CAST(row_number() OVER (PARTITION BY role ORDER BY rank ASC NULLS LAST, name ASC) AS INTEGER) AS position
FROM n
