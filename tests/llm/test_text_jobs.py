"""Training-text jobs against brute-force versions on small rows, odd ones included. All texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from propensia.llm import line_dedup, quality_rules, simhash, source_mixing, substring_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rule int, row string"


def frame(spark, texts):
    """Documents with extra columns whose names clash with those of the operators."""
    rows = [(k, t, None, f"s{k % 3}" if k % 5 else None, len(t or ""), 7, "x") for k, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


def words(n, seed, size=40):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = words(400, 1, 5000)
    out = {
        0: None,
        1: "",
        2: " \t\n\x0b ",
        3: "one",
        4: " ".join(base),
        5: " ".join(base),
        6: " ".join(base[:200] + ["changed"] + base[201:]),
        7: " ".join(base[100:149]),
        8: " ".join(base[100:150]) + "  é \x0c end",
        9: " ".join(words(90, 2, 9000) + base[300:380] + words(30, 3, 9000)),
        10: "\n".join(["a b c d e f g h"] * 6),
        11: " ".join(words(30_000, 4, 100_000)),
        12: "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 9",
        13: "# & | <x> $5 %% ** ÀÉ " * 4,
    }
    return out | {k: " ".join(words(60 + k, k, 9000)) for k in range(14, 30)}


def test_statistics_match_a_plain_count(spark, texts):
    got = {r.doc_id: r.s for r in frame(spark, texts).select("doc_id", quality_rules.text_statistics().alias("s")).collect()}
    for k, text in texts.items():
        split = (text or "").encode().split()
        w = [x.decode() for x in split]
        seen, lines = set(), [x for x in (text or "").split("\n") if x.encode().split()]
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        for i, x in enumerate(windows):
            if windows.count(x) > 1 if len(w) < 5000 else False:
                seen |= set(range(i, i + 8))
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(seen))
        assert tuple(got[k])[:5] == want, k


def test_decision_list_finds_the_rejected_kind(spark):
    good = {k: " ".join(words(50, k, 900)) for k in range(300)}
    bad = {k: " ".join(w + "%%%" for w in words(50, k, 900)) for k in range(300, 420)}
    docs = frame(spark, good | bad)
    labels = spark.createDataFrame([(k, int(k < 300), 0) for k in range(0, 420, 2)] + [(1, None, None), (9999, 0, 0)], "doc_id long, quality int, toxic int")
    kept = quality_rules.reject_low_quality(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(good)
    assert quality_rules.reject_low_quality(docs, labels.where("quality = 1")).count() == 420
    assert quality_rules.reject_low_quality(docs.limit(0), labels).count() == 0


def test_line_windows(spark):
    texts = {1: "a\nb\nc\nd", 2: "x\na\nb\nc\ny", 3: "b\nc\nd\n\nq", 4: "a\nb", 5: None, 6: "p\np\np\np\np", 7: "\n\n\n\n", 8: "a\nb\nc\nd"}
    docs = frame(spark, texts)
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs.union(docs.where("doc_id = 4"))).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "\nq", 4: "a\nb", 5: None, 6: "p\np\np", 7: "\n\n\n\n", 8: ""}
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_line_dedup_matches_a_plain_scan(spark):
    rng = random.Random(4)
    texts = {k: "\n".join(rng.choice(["a", "b", "c c", "", " "]) for _ in range(rng.randrange(14))) for k in range(60)}
    first, want = {}, {}
    for k, text in texts.items():
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for place in zip(full, full[1:], full[2:]):
            found = first.setdefault(tuple(lines[i] for i in place), (k, place))
            if found != (k, place):
                gone |= set(place) - (set(found[1]) if found[0] == k else set())
        want[k] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame(spark, texts)).collect()} == want


def plain_fingerprint(text):
    w = [x for x in (text or "").encode().lower().split()]
    if not w:
        return 0
    grams = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, texts):
    texts = {k: t for k, t in texts.items() if k != 11}
    texts |= {100 + k: " ".join(words(200, 50, 5000)[: 199 - k]) for k in range(8)}
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    docs = frame(spark, texts)
    got = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {k: (prints[k], group[k]) for k in prints}
    kept = simhash.one_per_group(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns


def test_one_per_group_keeps_texts_without_an_id_of_their_own(spark):
    a, b, c, d, e = (" ".join(words(80, k, 9000)) for k in range(90, 95))
    rows = [(1, a), (1, b), (1, b), (2, b), (None, a), (None, c), (None, c), (None, d), (3, e), (None, None)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (1, b), (None, c), (None, d), (3, e), (None, None)])


def test_bk_trees_find_all_links_of_a_dense_group():
    rng = np.random.default_rng(0)
    flips = np.uint64(1) << rng.integers(0, 64, (3000, 4), dtype=np.uint64)
    bits = np.unique(np.bitwise_xor.reduce(flips, 1) ^ np.uint64(0x1234567890ABCDEF))
    found = set()
    for a, b in simhash.BKTrees(np.zeros(len(bits), np.int64), bits).within(2):
        found |= set(zip(a.tolist(), b.tolist(), strict=True))
    apart = np.bitwise_count(bits[:, None] ^ bits[None, :])
    assert found == {(a, b) for a, b in zip(*np.nonzero(apart <= 2), strict=True) if b < a}


@pytest.mark.parametrize("block_words", [1_000_000, 150, 1])
def test_substring_dedup_matches_window_lookup(spark, texts, block_words):
    notice = words(58, 70, 9000)
    texts = texts | {k: " ".join(words(k % 7, k, 9000) + notice + words(40, k + 1, 9000)) for k in range(200, 240)}
    # periodic text: fragments longer than two windows
    texts |= {300: "of " * 120, 301: "of " * 150, 302: "x y " + "a b c " * 70 + "z", 303: "a b c " * 90 + "of " * 130 + "end", 304: "new " * 200}
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs.repartition(5), block_words=block_words).collect()}
    first = {}
    for k in sorted(texts):
        w = (texts[k] or "").encode().split()
        covered, own = set(), [tuple(w[i : i + 50]) for i in range(len(w) - 49)]
        for i, x in enumerate(own):
            if first.get(x, k) < k:
                covered |= set(range(i, i + 50))
        for x in own:
            first.setdefault(x, k)
        left = b" ".join(x for i, x in enumerate(w) if i not in covered)
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(covered)), k
        assert hashlib.sha256(got[k].text.encode()).digest() == hashlib.sha256(left).digest()
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_substring_dedup_of_texts_that_share_an_id(spark):
    long, short = words(300, 80, 9000), words(60, 81, 9000)
    rows = [(1, " ".join(long)), (1, " ".join(short)), (2, " ".join(long[200:280])), (3, " ".join(short)), (None, " ".join(short))]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 60, 0), (1, 60, 0), (1, 300, 0), (2, 80, 80), (3, 60, 60)]


def test_mixing_inverts_the_poisson_distribution(spark):
    rows = [(k if k % 2 else None, f"text {k}", None, "a", 9, 7, "x") for k in range(3000)]
    rows += [(-k, "z" * 100, None, "b", 9, 7, "x") for k in range(1, 3000)]
    docs = spark.createDataFrame(rows, DOCS)
    rate = {r["source"]: r["rate"] for r in source_mixing.source_rates(docs).collect()}
    got = {r["text"]: r["n"] for r in source_mixing.mix_sources(docs).where("row.source = 'a'").groupBy("row.text").agg(F.count("*").alias("n")).collect()}
    key = F.coalesce("doc_id", F.xxhash64("text"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(20), key, F.lit(1)), 11) + 0.5) / 2.0**53
    for text, u in docs.where("source = 'a'").select("text", draw).collect():
        n, term = 0, np.exp(-rate["a"])
        below = term
        while below < u:
            n += 1
            term *= rate["a"] / n
            below += term
        assert got.get(text, 0) == n
    assert 0 < len([t for t in got if int(t[5:]) % 2 == 0]) < 1500


def test_mixing_reaches_target_weights(spark):
    rows = [(k, "x" * 99, None, "big" if k % 4 else None, 99, 7, "x") for k in range(8000)]
    docs = spark.createDataFrame(rows, DOCS)
    targets = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 0.0)], "source string, weight double")
    mixed = source_mixing.mixed_documents(docs, targets)
    assert mixed.columns == docs.columns
    size = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(size["big"] - 4000) < 250 and abs(size[None] - 4000) < 350
    times = source_mixing.mix_sources(docs, targets).groupBy("row.doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("c"))
    assert times.where("n != c + 1").count() == 0
    zero = 1 - times.join(docs.where("source IS NULL"), "doc_id").count() / 2000
    assert abs(zero - np.exp(-2)) < 0.03
    assert source_mixing.mixed_documents(docs.limit(0)).count() == 0
    many = source_mixing.mix_sources(docs.where("doc_id < 40"), spark.createDataFrame([("big", 1.0), (None, 1e-3)], "source string, weight double"))
    assert many.count() > 0
