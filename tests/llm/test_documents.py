"""Corpus operators against brute force, on small rows that include odd ones."""

import gzip
import hashlib
import io
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rivulet.llm import (decontamination, fingerprints, mixing, near_duplicates, quality, repeated_passages, secrets,
                         surrogates, token_trees)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, _id string, key int"


def sentence(seed: int, n: int) -> list[str]:
    return [f"w{int(hashlib.md5(f'{seed} {i}'.encode()).hexdigest()[:6], 16) % 5000}" for i in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base = sentence(1, 300)
    near = [base[:40 * k] + ["changed"] + base[40 * k + 1:] for k in range(1, 6)]
    out = [" ".join(base), *map(" ".join, near), " ".join(sentence(2, 80)), "é ü " * 120, "same " * 400, "one", "ONE", "", None,
           "  \n\t ", " ".join(sentence(3, 4)), " ".join(sentence(4, 60) + base[100:150]), " ".join(sentence(5, 20_000))]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "x", 1) for i, t in enumerate(out)]
    return [*rows, rows[0], rows[12], (None, " ".join(base), "s1", "x", 1), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def empty(docs):
    return docs.where("false")


def test_mix_meets_its_targets(docs):
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == docs.count()
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"], r["target"]] += r["taken"]
    assert all(abs(n - target) <= 2 for (_, target), n in taken.items())
    assert sum(r["size"] for r in rows) * 1.5 == pytest.approx(sum(t for _, t in taken))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.plan_mix(docs.repartition(5)).collect()))
    mixed = mixing.take_mix(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    largest = max(r["size"] for r in rows)
    per_source = Counter()
    for r in mixed.collect():
        per_source[r["source"]] += len(WORDS.findall(r["text"]))
    assert all(abs(per_source[source] - target) <= largest / 2 + 1 for source, target in taken)
    assert mixing.take_mix(empty(docs)).count() == 0


def test_mix_takes_whole_documents(spark):
    for n in (1, 3, 501):
        whole = {i: " ".join(sentence(i, 7)) for i in range(n)}
        docs = spark.createDataFrame([(i, t, "s", 9, 8) for i, t in whole.items()], "doc_id long, text string, source string, copy int, cut int")
        rows = mixing.take_mix(docs, share=1.55).collect()
        assert all(r["text"] == whole[r["doc_id"]] and r["cut"] == 8 for r in rows)
        assert abs(len(rows) - 1.55 * n) <= 0.5 + 1e-9
        assert len({(r["doc_id"], r["copy"]) for r in rows}) == len(rows)


def test_repeated_passages_match_brute_force(docs, texts):
    raw = [(t[1] or "").encode() for t in texts]
    seen = Counter(t[s:s + 200] for t in raw for s in range(len(t) - 199))
    want = []
    for row, t in zip(texts, raw, strict=True):
        hit = set().union(*(range(s, s + 200) for s in range(len(t) - 199) if seen[t[s:s + 200]] > 1)) if len(t) >= 200 else set()
        want.append((row[0], len(t), bytes(b for i, b in enumerate(t) if i not in hit)))
    got = [(r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in repeated_passages.remove_repeated(docs).collect()]
    assert Counter(got) == Counter(want)
    assert repeated_passages.remove_repeated(empty(docs)).count() == 0


def test_fingerprints_find_common_extensions():
    a, b = fingerprints.PrefixHashes("xxabcdefgh"), fingerprints.PrefixHashes("abcdeZ")
    assert a.common_extension(2, b, 0) == 5 and a.span(2, 5) == b.span(0, 3) and a.span(2, 5) != b.span(1, 4)
    text = " ".join(sentence(1, 500))
    same, other = fingerprints.fingerprint(text), fingerprints.fingerprint(" ".join(sentence(2, 500)))
    edited = fingerprints.fingerprint(text[:1000] + "!" + text[1001:])
    assert fingerprints.likeness(same, fingerprints.fingerprint(text)) == 1
    assert fingerprints.likeness(same, edited) > 0.7 > 0.1 > fingerprints.likeness(same, other)
    assert fingerprints.likeness(fingerprints.fingerprint(None), fingerprints.fingerprint("")) == 1
    assert fingerprints.likeness(fingerprints.fingerprint(""), same) == 0


def test_fingerprints_find_inner_and_shifted_text():
    text = " ".join(sentence(1, 500))
    whole = fingerprints.fingerprint(text)
    both_ends = fingerprints.fingerprint("?" + text[1:-1] + "?")
    moved = fingerprints.fingerprint(text[1500:] + " " + text[:1500])
    within = fingerprints.fingerprint(" ".join(sentence(2, 100)) + text + " ".join(sentence(3, 100)))
    assert min(fingerprints.likeness(whole, f) for f in (both_ends, moved)) > 0.9
    assert 0.6 < fingerprints.likeness(whole, within) < 0.75
    for piece in ("a", "same ", "é"):  # text that repeats itself has no places to choose by content
        long = piece * 6000
        cuts = fingerprints.PrefixHashes(long).cuts()
        assert cuts[0] == 0 and cuts[-1] == len(long) and 0 < np.diff(cuts).min() <= np.diff(cuts).max() <= fingerprints.LONGEST
        assert fingerprints.likeness(fingerprints.fingerprint(long), fingerprints.fingerprint("?" + long + "?")) > 0.9


def test_near_duplicates_match_brute_force(docs, texts):
    def shingles(text):
        w = WORDS.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
        return frozenset(tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))) if w else frozenset()

    sets = [shingles(t[1]) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = defaultdict(list)
    for g, t in zip(group, texts, strict=True):
        ids[g].append(t[0])
    want = [(t[0], len(s), min((x for x in ids[g] if x is not None), default=None)) for t, s, g in zip(texts, sets, group, strict=True)]
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs).collect())) == Counter(want)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    with_words = [r["doc_id"] for r in kept.collect() if WORDS.search(r["text"] or "")]
    assert sorted(with_words) == sorted({w[2] for w in want if w[1]})
    assert near_duplicates.near_duplicates(empty(docs)).count() == 0


def test_one_document_of_each_is_kept_by_id_and_text(spark):
    a, b, c, d, e = (" ".join(sentence(k, 60)) for k in range(10, 15))
    rows = [(1, a), (None, a + " more"), (None, b), (None, b), (None, c), (None, None), (None, " "), (7, d), (7, e), (7, a), (8, e + " more"), (8, None)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (None, c), (None, None), (None, " "), (7, d), (7, e), (8, None)])


def test_sketches_never_understate_what_sets_share():
    rng = np.random.default_rng(7)
    for n, m, shared in ((1, 1, 1), (1, 9, 1), (700, 800, 650), (700, 700, 0), (3, 20_000, 2), (20_000, 19_000, 15_000)):
        both = rng.integers(0, 2**64, shared, dtype=np.uint64)
        x, y = (np.unique(np.append(both, rng.integers(0, 2**64, k - shared, dtype=np.uint64))) for k in (n, m))
        most, total = near_duplicates._common_at_most(*(pa.scalar(near_duplicates._sketch(s), pa.binary()) for s in (x, y)))
        assert total == len(x) + len(y)
        assert shared <= most <= min(len(x), len(y))


def test_quality_is_learnt_from_labels(spark, docs):
    good = [(i, " ".join(sentence(i, 60)), 1) for i in range(200)]
    bad = [(i, " ".join(w + "***" for w in sentence(i, 60)), 0) for i in range(200, 400)]
    rows = spark.createDataFrame([(i, t, q) for i, t, q in good + bad], "doc_id long, text string, quality int")
    score = quality.quality_column(quality.fit_quality(rows.drop("quality"), rows.select("doc_id", "quality")))
    held = rows.where(quality.held_out(F.col("doc_id"))).withColumn("score", score("text")).collect()
    assert len(held) > 40 and all((r["score"] >= 0.3) == (r["quality"] == 1) for r in held)
    assert all(0 <= r["s"] <= 1 for r in docs.select(score("text").alias("s")).collect())
    unlabelled = quality.keep_good(docs, docs, rows.select("doc_id", "quality").where("false"))
    assert unlabelled.count() == docs.count()


def test_quality_is_learnt_from_whole_texts(spark):
    # the first 9,000 characters of all texts are of one kind; only what follows tells good from bad
    start = " ".join(sentence(0, 2000))[:9000]
    rows = [(i, start + " ".join(w + "***" * (i % 2) for w in sentence(i, 2000)), 1 - i % 2) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    score = quality.quality_column(quality.fit_quality(docs.drop("quality"), docs.select("doc_id", "quality")))
    held = docs.where(quality.held_out(F.col("doc_id"))).withColumn("score", score("text")).collect()
    assert len(held) > 10 and all((r["score"] >= 0.5) == (r["quality"] == 1) for r in held)


def test_benchmark_windows_match_brute_force(spark, docs, texts):
    items = [("a", texts[0][1][50:400]), ("b", "one"), ("c", None), ("d", "..."), ("e", " ".join(sentence(2, 80)[10:15]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(t):
        return word.findall((t or "").translate({i: i + 32 for i in range(65, 91)}))

    windows = defaultdict(set)
    for item, t in items:
        w = words(t)
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[k:k + 10])].add(item)
    want = []
    for t in texts:
        w, hit, found = words(t[1]), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= items_here
        want.append((t[0], len(w), len(hit), tuple(sorted(found))))
    report = decontamination.contamination(docs, bench)
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in report.collect()) == Counter(want)
    joined = decontamination.contamination(docs, bench, copied_rows=0)  # as with a benchmark too large to be copied
    assert Counter(map(str, joined.collect())) == Counter(map(str, report.collect()))
    clean = decontamination.decontaminate(docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(w[2] == 0 for w in want)
    cut = decontamination.decontaminate(docs, bench, remove="spans")
    assert sum(len(words(r["text"])) for r in cut.collect()) == sum(w[1] - w[2] for w in want)
    assert decontamination.contamination(docs, bench.where("false")).where("n_hit > 0").count() == 0


def test_token_trees_follow_edits():
    count = token_trees.counter(token_trees.vocabulary())
    text = " ".join(sentence(1, 900)) + "  \n it's"
    tree = token_trees.TokenTree.of(text, count)
    for start, end, new in [(0, 0, "x"), (500, 530, " new words  "), (40, 41, ""), (3000, 3000, "'s"), (10, 4000, ""), (0, 10 ** 6, ""), (0, 0, "a b")]:
        text, tree, encoded = tree.edited(text, min(start, len(text)), min(end, len(text)), new, count)
        assert tree.total == len(count.encoding.encode_ordinary(text)) and tree.chars[1] == len(text) and encoded <= len(text)


def test_surrogates_are_distinct_and_consistent(spark, docs):
    # all personal data here is made up for the test
    text = "Mr. John Roe, john.roe@mail1.example.com, JOHN.ROE@MAIL1.EXAMPLE.COM, +1 (212) 555-0187, 4111 1111 1111 1111, 192.0.2.7; Mrs Anna Roe"
    new, found = surrogates.replace_entities(text, b"key")
    by = {entity: new for _, entity, new in found}
    assert len(found) == 7 and all(e not in new for e in by)
    assert by["john.roe@mail1.example.com"].upper() == by["JOHN.ROE@MAIL1.EXAMPLE.COM"]
    assert by["Mr. John Roe"].split()[1] in surrogates.GIVEN_NAMES[0] and by["Mrs Anna Roe"].split()[1] in surrogates.GIVEN_NAMES[1]
    card = re.sub(r"\D", "", by["4111 1111 1111 1111"])
    assert surrogates._luhn(card[:-1]) == int(card[-1])
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.format_string("u%d@mail.example.com +1 (212) 555-%04d", "id", "id").alias("text"))
    out = surrogates.with_surrogates(many, "key", entities="entities")
    assert out.select(F.explode("entities")).count() == 6000 and surrogates.colliding_surrogates(out).count() == 0
    same = surrogates.with_surrogates(docs, "key")
    assert same.columns == docs.columns and same.exceptAll(docs).count() == 0


def test_surrogates_cover_later_mentions_and_national_phones():
    # all personal data here is made up for the test
    text = "Smith met Mr. John Smith. Later SMITH's friend Thomas saw John; Smithson and the smith stayed. Mr. President, the President left."
    new, found = surrogates.replace_entities(text, b"key")
    first, last = next(s for _, e, s in found if e == "Mr. John Smith").split()[1:]
    assert new.startswith(f"{last} met Mr. {first} {last}. Later {last.upper()}'s friend Thomas saw {first}; Smithson and the smith stayed.")
    assert new.endswith(", the President left.")
    phones = ["(212) 555-0100", "212-555-0100", "1 212.555.0100", "020 7946 0958", "(0161) 496 0123", "030/1234567", "01 99 00 12 34"]
    for phone in phones:
        new, found = surrogates.replace_entities(f"Call {phone}.", b"key")
        assert [(k, e) for k, e, _ in found] == [("phone", phone)] and phone not in new
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {phone}.")
    plain = "On 01.02.2023 and 2023-01-02, ISSN 0028-0836, 1,200 300 4000 or 100 200 3000, pages 212-555, 3.212.555.0100, version 0.10.20"
    assert surrogates.replace_entities(plain, b"key") == (plain, [])


def test_secret_scan_matches_plain_expressions(spark, docs):
    # all credentials here are made up for the test
    rows = ["Password = 'abc' token: \"abcdef12\"", "api_key=" + "0f" * 12 + " AKIA" + "Z" * 16, "Key secret=short.", None, "", "AKIA123", "toKen=12345 token=123456"]
    found = secrets.find_secrets(spark.createDataFrame([(t,) for t in rows], "text string"), secrets.BASE_RULES).collect()
    for r in found:
        want = [(m.start(), k, m.end()) for k, rule in enumerate(secrets.BASE_RULES) for m in rule.compiled().finditer(r["text"] or "")
                if len(m.group(rule.group)) >= rule.least]
        assert [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] == [(secrets.BASE_RULES[k].kind, a, b) for a, k, b in sorted(want)]
    assert [len(r["secrets"]) for r in found] == [1, 3, 1, 0, 0, 0, 1]
    assert secrets.trigram_query(secrets.parser.parse("[0-9a-f]+")) is None
    assert secrets.trigram_query(secrets.parser.parse("(abc|xyz)+d")) == ("or", "abc", "xyz")
    assert secrets.find_secrets(docs).where(F.size("secrets") > 0).count() == 0
