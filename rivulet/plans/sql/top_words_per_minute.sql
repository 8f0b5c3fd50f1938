-- The three most frequent lower-cased words per minute.
WITH s AS (
    SELECT sentence_id, ts,
           list_filter(regexp_split_to_array(coalesce(sentence, ''), '[ \t\n\r\f\x0b]+'), lambda x: x <> '') AS w
    FROM sentences
), u AS (SELECT epoch_us(ts) // 60000000 AS m, lower(unnest(w)) AS word FROM s),
c AS (SELECT m, word, count(*) AS occurrences FROM u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY occurrences DESC, word) AS rank FROM c)
SELECT to_timestamp(m * 60) AS minute_start, CAST(rank AS INTEGER) AS rank, word, occurrences FROM r WHERE rank <= 3
