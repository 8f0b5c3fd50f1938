-- Every word with six exclamation marks, with its position.
WITH s AS (
    SELECT sentence_id, ts,
           list_filter(regexp_split_to_array(coalesce(sentence, ''), '[ \t\n\r\f\x0b]+'), lambda x: x <> '') AS w
    FROM sentences
)
SELECT sentence_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) || '!!!!!!' AS word FROM s
