-- The ten best matches of each search by BM25, with terms of letters, digits and combining marks.
WITH words AS (
    SELECT sentence_id, lower(unnest(regexp_extract_all(sentence, '[\p{L}\p{M}\p{Nd}]+'))) AS term FROM sentences
), docs AS (SELECT sentence_id, count(*) AS len FROM words GROUP BY ALL),
total AS (SELECT count(*) AS n, avg(len) AS mean FROM docs),
tf AS (SELECT sentence_id, term, count(*) AS f FROM words GROUP BY ALL),
df AS (SELECT term, count(*) AS n FROM tf GROUP BY ALL),
asked AS (
    SELECT DISTINCT search, lower(unnest(regexp_extract_all(search, '[\p{L}\p{M}\p{Nd}]+'))) AS term
    FROM (VALUES ('river stone'), ('Café lantern'), ('harbor tide glacier')) s(search)
), scores AS (
    SELECT search, sentence_id, sum(ln(1 + (total.n - df.n + 0.5) / (df.n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / mean))) AS score
    FROM asked JOIN tf USING (term) JOIN df USING (term) JOIN docs USING (sentence_id), total GROUP BY ALL
), ranked AS (SELECT search, row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, sentence_id)::INT AS rank, sentence_id, score FROM scores)
SELECT * FROM ranked WHERE rank <= 10
