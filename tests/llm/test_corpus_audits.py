"""Source divergence, target resampling and repeated strings against brute-force versions on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from propensia.llm import repeated_strings, source_divergence, target_resampling

DOCS = "doc_id long, text string, lang string, source string, n long, term string"


def prose(n, seed, size=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["Wé", "x9y", "don't", "A", "zz"]) + "abcdefghij"[rng.randrange(10)] * int(rng.expovariate(size / 150)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    out = [(k, prose(30 + k, k % 70), ["en", "de", None][k % 3], [None, "a", "b", "", "é"][k % 5], 1, "t") for k in range(150)]
    out += [(150, None, "en", "nothing", 1, "t"), (151, "", "xx", "a", 1, None), (152, "1 2 3", "xx", None, 1, None), (153, "same same", "xx", "b", 1, "t")]
    return out + [(154, prose(4000, 3), "en", "a", 1, "t"), *out[:3]]


def plain_divergence(rows, min_docs, top):
    docs, counts, groups = {}, {}, {}
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.setdefault(lang, set()).add(source)
        docs.setdefault(lang, Counter()).update(set(found))
        counts.setdefault((lang, source), Counter()).update(found)
    out = set()
    for lang, sources in groups.items():
        terms = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(terms)) for t in terms}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pair = [(-sum(abs(own[s][t] - own[o][t]) for t in terms), o.encode()) for o in sources - {s}]
            term = [(whole[t] - own[s][t], t.encode()) for t in terms if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, ranked in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize(("min_docs", "top", "tile"), [(5, 50, 64), (3, 4, 2), (1000, 5, 64)])
def test_divergence_report(spark, rows, monkeypatch, min_docs, top, tile):
    monkeypatch.setattr(source_divergence, "_TILE", tile)
    monkeypatch.setattr(source_divergence, "_CELLS", 100)
    got = source_divergence.divergence_report(spark.createDataFrame(rows, DOCS).repartition(3), min_docs, top).collect()
    want = plain_divergence(rows, min_docs, top)
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_skyband_keeps_what_fewer_than_k_dominate(spark):
    rng = random.Random(1)
    rows = [("en", f"s{k % 2}", f"t{rng.randrange(10**6)}", rng.randrange(12), rng.randrange(12)) for k in range(400)]
    rows = list({r[1:3]: r for r in rows}.values())
    counts = spark.createDataFrame(rows, "lang string, source string, term string, n long, lang_n long").coalesce(1)

    def rivals(r):
        return sum(o[1] == r[1] and o[2] < r[2] and o[3] >= r[3] and o[4] <= r[4] for o in rows)

    assert {tuple(r) for r in source_divergence.skyband(counts, 3).collect()} == {r for r in rows if rivals(r) < 3}


def test_divergence_of_no_documents(spark):
    assert source_divergence.divergence_report(spark.createDataFrame([], DOCS)).count() == 0


def runs(text, longest):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


@pytest.mark.parametrize(("words", "buckets", "percent"), [(2, 10_000, 25), (1, 50, 100), (3, 70_000, 10)])
def test_draw_like_target(spark, rows, words, buckets, percent):
    rows = rows[:155]
    wanted = [prose(300, 5), None, "", "A b"]

    def hist(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in runs(t, words)[1])

    own, target = hist([r[1] for r in rows]), hist(wanted)
    s, t = own.total() + buckets, target.total() + buckets
    want = {}
    for doc_id, text, *_ in rows:
        n, features = runs(text, words)
        gains = [math.floor(1000 * math.log((target[b] + 1) * s / ((own[b] + 1) * t))) for b in (zlib.crc32(f.encode()) % buckets for f in features)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        want[doc_id] = [n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    long = sorted((-v[3], k) for k, v in want.items() if v[0] >= 20)
    rank = {k: place for place, (_, k) in enumerate(long[: len(long) * percent // 100], 1)}
    docs, texts = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(t,) for t in wanted], "text string")
    got = target_resampling.draw_like_target(docs.repartition(3), texts, percent, words, buckets).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [(k, *v[1:], rank.get(k)) for k, v in sorted(want.items())]


def test_drawing_odd_rows(spark):
    text = prose(40, 1)
    docs = spark.createDataFrame([(None, text), (None, None), (1, text), (1, text)], "doc_id long, text string")
    target = docs.select("text")
    assert sorted(r["rank"] or 0 for r in target_resampling.draw_like_target(docs, target, percent=100).collect()) == [0, 1, 2, 3]
    assert target_resampling.draw_like_target(docs.limit(0), target).count() == 0
    assert target_resampling.draw_like_target(docs, target.limit(0)).count() == 4


@pytest.mark.parametrize("block_bytes", [1 << 19, 2000])
def test_repeated_strings(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_strings, "_SLICE_BYTES", 3000)
    base, notice = prose(300, 1, 400), "the very same notice in é many documents, at least fifty bytes. "
    texts = {1: base, 2: base, 3: base[:700] + "X" + base[700:], 4: base[200:249], 5: base[200:250] + "\0", 6: None, 7: "", 8: "-" * 300, 9: "-" * 1000 + "ab" * 200, 10: "ba" * 90 + "-" * 49}
    texts |= {k: prose(k % 9, k) + notice + prose(60, k) for k in range(20, 60)}
    texts |= {60: "\0" * 70, 61: "x" + "\0" * 60, 62: notice * 3}
    rows = [(k, t, None, None, 1, "t") for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[1], (None, base, None, None, 1, "t"), (2, base[300:500], None, None, 1, "t")], DOCS)
    got = repeated_strings.remove_repeated_strings(docs.repartition(3), block_bytes=block_bytes).collect()
    first = {}
    for k, text in [*texts.items(), (2, base[300:500])]:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(k, first.get(data[i : i + 50], k))
    want = []
    for k, text in [*texts.items(), (2, base), (None, base), (2, base[300:500])]:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 49):
            if k is not None and first[data[i : i + 50]] < k:
                gone |= set(range(i, i + 50))
        want.append((k, len(data), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(data) if i not in gone)))
    assert Counter((r.doc_id, r.n_bytes, len(r.spans), bytes(r.left)) for r in got) == Counter(want)
    assert all(a.end < b.start for r in got for a, b in zip(r.spans, r.spans[1:]))
    assert repeated_strings.remove_repeated_strings(docs.limit(0)).count() == 0


def test_maximal_repeats_have_all_places():
    text = [b"xxabcabcabcy", b"qabcabcz", b"abcaw"]
    size = np.array([len(t) for t in text])
    starts = np.cumsum(size + 1) - size - 1
    joined = np.frombuffer(b"\0".join(text) + b"\0", np.uint8).astype(np.int16)
    order, nodes = repeated_strings.maximal_repeats(joined, starts, starts + size, 3)
    got = {(bytes(joined[order[a]:][:n].astype(np.uint8)), tuple(sorted(order[a : b + 1].tolist()))) for n, a, b in nodes.T}
    whole = bytes(joined.astype(np.uint8))

    def places(s):
        return tuple(i for i in range(len(whole)) if whole.startswith(s, i))

    strings = {whole[i:j] for i in range(len(whole)) for j in range(i + 3, len(whole)) if b"\0" not in whole[i:j]}
    repeats = {s for s in strings if len(places(s)) > 1}
    longer = {s for s in repeats if any(places(x) == tuple(p - d for p in places(s)) for x in repeats for d in (x.find(s),) if len(x) > len(s) and d >= 0)}
    assert got == {(s, places(s)) for s in repeats - longer}
