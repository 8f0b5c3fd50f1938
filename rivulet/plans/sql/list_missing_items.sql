-- Expected items absent from the actual list, with their position among the expected items.
WITH e AS (
    SELECT list_id,
           list_filter(list_transform(string_split(expected, ','), lambda x: trim(x)), lambda x: x <> '') AS exp,
           list_filter(list_transform(string_split(coalesce(actual, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS act
    FROM list_pairs
), u AS (SELECT list_id, act, unnest(exp) AS item, generate_subscripts(exp, 1) AS pos FROM e)
SELECT list_id, CAST(pos AS INTEGER) AS pos, item FROM u WHERE NOT list_contains(act, item)
