-- Occurrences per 10 s window and exact word.
WITH s AS (
    SELECT sentence_id, ts,
           list_filter(regexp_split_to_array(coalesce(sentence, ''), '[ \t\n\r\f\x0b]+'), lambda x: x <> '') AS w
    FROM sentences
), u AS (SELECT ts, unnest(w) AS word FROM s)
SELECT to_timestamp(epoch_us(ts) // 10000000 * 10) AS window_start, word, count(*) AS occurrences FROM u GROUP BY 1, 2
