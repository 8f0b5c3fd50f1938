-- Words and sentences with words per 10 s window.
WITH s AS (
    SELECT sentence_id, ts,
           list_filter(regexp_split_to_array(coalesce(sentence, ''), '[ \t\n\r\f\x0b]+'), lambda x: x <> '') AS w
    FROM sentences
)
SELECT to_timestamp(epoch_us(ts) // 10000000 * 10) AS window_start, sum(len(w))::BIGINT AS words, count(*) AS sentences
FROM s WHERE len(w) > 0 GROUP BY 1
