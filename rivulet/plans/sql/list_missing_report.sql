-- Missing items in expected order per list, an all-present flag and a message.
WITH e AS (
    SELECT list_id,
           list_filter(list_transform(string_split(expected, ','), lambda x: trim(x)), lambda x: x <> '') AS exp,
           list_filter(list_transform(string_split(coalesce(actual, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS act
    FROM list_pairs
), m AS (SELECT list_id, list_filter(exp, lambda x: NOT list_contains(act, x)) AS missing FROM e)
SELECT list_id, missing, len(missing) = 0 AS all_present,
       CASE WHEN len(missing) = 0 THEN 'all present' ELSE 'missing: ' || array_to_string(missing, ',') END AS message
FROM m
