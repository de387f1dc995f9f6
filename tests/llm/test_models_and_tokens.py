"""Packing, token shards, language model, neighbour graph and page text on small made-up rows."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from propensia.llm import maxent_lm, neighbour_graph, packing, token_shards, tokens
from propensia.llm.html_text import extract_text, visible_text

ODD_TEXTS = ["", " ", "a", "  two  spaces \n x\n\n y\t z ", "<|endoftext|> it's 12345 ok!! <|endoftext|>x<|endoftext|><|endoftext|>  y", "é   x\x1c y", "日本語 text", "ab" * 5000, "word " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t) for k, t in enumerate([None, *ODD_TEXTS])] + [(3, "repeated id")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(2)


def test_encoding_equals_the_tokenizer_of_the_vocabulary():
    encoder = tokens.WordEncoder(tokens.ranks_file())
    tokenizer = Tokenizer.from_file(tokens.ranks_file().replace(".tiktoken", ".json"))
    for text in ODD_TEXTS:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_packing_places_every_token_once(docs):
    encoder = tokens.WordEncoder(tokens.ranks_file())
    rows = packing.pack_documents(docs, window=256).collect()
    windows, total = defaultdict(list), 0
    for r in rows:
        assert len(r.ids) == r.length <= 256
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        windows[r.sequence_id].append((r.offset, r.length))
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
        total += at
    want = sum(len(encoder.encode(r.text or "")) // 4 + 1 for r in docs.collect())
    assert total == want
    whole = sorted((r for r in rows if r.doc_id == 9), key=lambda r: r.start)
    assert [x for r in whole for x in r.ids] == np.frombuffer(encoder.encode(ODD_TEXTS[8]), "<u4").tolist() + [1]
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_window():
    windows = packing.OpenWindows(100)
    assert [windows.place(n) for n in (70, 60, 50)] == [(0, 0), (1, 0), (2, 0)]
    assert [windows.place(n) for n in (30, 35, 50, 5, 100, 1)] == [(0, 70), (1, 60), (2, 50), (1, 95), (3, 0), (4, 0)]


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_slots_are_a_permutation(n):
    slots = token_shards.permuted_slots(np.arange(n), n, key=9)
    assert sorted(slots.tolist()) == list(range(n))


def test_shards_round_trip(docs, tmp_path):
    dictionary = token_shards.sample_dictionary(docs, length=64)
    assert dictionary
    sequences = token_shards.token_sequences(docs, length=64, dictionary=dictionary).cache()
    placed = token_shards.write_shards(sequences, str(tmp_path / "out"), length=64, per_shard=16, dictionary=dictionary).orderBy("slot").collect()
    read = list(token_shards.read_slots(str(tmp_path / "out"), 0, 64, 16))
    assert [r.slot for r in placed] == list(range(len(read))) and len(read) == sequences.count()
    assert [zlib.crc32(x.tobytes()) for x in read] == [r.ids_crc32 for r in placed]
    resumed = list(token_shards.read_slots(str(tmp_path / "out"), 21, 64, 16))
    assert all((a == b).all() for a, b in zip(resumed, read[21:], strict=True))
    encoder = tokens.WordEncoder(tokens.ranks_file())
    want = Counter(x for r in docs.collect() for x in np.frombuffer(encoder.encode(r.text or ""), "<u4").tolist() + [1])
    got = Counter(x for record in read for x in record.tolist())
    del want[1], got[1]
    assert got == want
    assert token_shards.write_shards(sequences.limit(0), str(tmp_path / "none")).count() == 0


def test_language_model(spark):
    rng = np.random.default_rng(0)
    kinds = [[f"{a}{end}" for a in "bcdfghklmnprst" for _ in "x"] for end in ("ing", "eau", "heit")]
    texts = {k: " ".join(rng.choice(kinds[k % 3], 80)) for k in range(240)} | {240: None, 241: "  ", 242: "UNSEEN Words été"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    training = docs.where("doc_id % 4 != 1")
    got = {r.doc_id: r for r in maxent_lm.score_documents(docs, training).collect()}
    split = {k: [*(t or "").encode().lower().split(), None] for k, t in texts.items()}
    counts = Counter(w for k in texts if k % 4 != 1 for w in split[k])
    n, v = sum(counts.values()), len(counts)
    for k, ws in split.items():
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert abs(got[k].base_score - base) < 1e-6
    held = [k for k in range(240) if k % 4 == 1]
    assert sum(got[k].score for k in held) > 0.8 * sum(got[k].base_score for k in held)
    assert maxent_lm.score_documents(docs.limit(0), docs.limit(0)).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    points[100:160] = points[100]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    rows += [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] + [1.0] * 11), (2004, [1.0]), (5, points[5].tolist())]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = defaultdict(list)
    for r in neighbour_graph.nearest_vectors(vectors, vectors.where("id % 20 = 0")).orderBy("query_id", "rank").collect():
        assert r.rank == len(found[r.query_id]) + 1
        assert abs(r.score - points[r.query_id] @ points[r.id]) < 1e-9
        found[r.query_id].append(r.id)
    right = 0
    for q in range(0, 1500, 20):
        order = [x for x in np.lexsort((np.arange(1500), -np.round(points @ points[q], 9))).tolist() if x != q][:20]
        right += len(set(order) & set(found[q]))
    assert set(found) == set(range(0, 1500, 20)) and right >= 0.9 * 20 * 75
    few = neighbour_graph.nearest_vectors(vectors.where("id < 3"), vectors.where("id = 0")).collect()
    assert sorted(r.id for r in few) == [1, 2]
    assert neighbour_graph.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_neighbours_in_several_shards_of_tight_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "SHARD_VECTORS", 1500)
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(100, 16)), 40, 0) + rng.normal(size=(4000, 16)) / 50
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "id long, vector array<double>")
    found = defaultdict(set)
    for r in neighbour_graph.nearest_vectors(vectors, vectors.where("id % 20 = 0")).collect():
        found[r.query_id].add(r.id)
    near = points[::20] @ points.T
    near[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    right = sum(len(found[20 * k] & set(np.argsort(-row)[:20].tolist())) for k, row in enumerate(near))
    assert right >= 0.9 * 20 * 200


def test_neighbours_in_many_tight_groups(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 16))
    points = np.repeat(centres / np.linalg.norm(centres, axis=1, keepdims=True), 40, 0) + rng.normal(size=(12_000, 16)) * 0.01
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "id long, vector array<double>")
    found = defaultdict(set)
    for r in neighbour_graph.nearest_vectors(vectors, vectors.where("id % 40 = 7")).collect():
        found[r.query_id].add(r.id)
    near = points[7::40] @ points.T
    near[np.arange(300), np.arange(7, 12_000, 40)] = -np.inf
    right = sum(len(found[40 * k + 7] & set(row.tolist())) for k, row in enumerate(np.argsort(-near, axis=1)[:, :20]))
    assert right >= 0.9 * 20 * 300


def test_visible_text():
    page = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body><h1>Head</h1><p>One <b>two</b>
      three<p>Next<br>line<ul><li>a<li>b<ul><li>c</ul></ul><ol start=3><li>x<li>y</ol><div hidden>no</div>
      <div style="display: none">no<p>no</div><!-- no --><table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table>a &amp; b
      <pre>\n a  b\n   c</pre><script>var a = "</p>";</script>tail"""
    assert visible_text(page).split("\n") == [
        "Head", "", "One two three", "", "Next", "line", "", "- a", "- b", "  - c", "", "3. x", "4. y", "",
        "Name       Qty", "apple pie  3", "", "a & b", "", " a  b", "   c", "", "tail",
    ]


def test_stray_quotes_do_not_swallow_text():
    assert visible_text('<p>a <a href="x"">b</a> c<p>d <i title="y">e</i>') == "a b c\n\nd e"
    assert visible_text("<p title=don't>a</p><p>it's</p>b") == "a\n\nit's\n\nb"
    assert visible_text('<p title = "1 > 0" class=\'>\'>a<b ="x>b</b><i x=>c</i><a href="/"hidden">d</a><u id="e"hidden>no</u>') == "abcd"


def test_content_ends_an_open_head():
    head = "<html><head>\n<meta charset=utf-8><title>no</title> <style>p{}</style>\n"
    assert visible_text(head + "<h1>Hello</h1><p>a") == "Hello\n\na"
    assert visible_text(head + "Hello<p>a") == "Hello\n\na"
    assert visible_text(head + "<noscript><img>no</noscript></head><body>a") == "a"


def test_text_outside_cells_stands_before_the_table():
    assert visible_text("<table><tr>lost<td>a</td>stray<td>b") == "loststray\na  b"
    assert visible_text("<table><caption>C</caption><tr><td>a<td>b</tr><b>x</b></table>y") == "x\nC\na  b\n\ny"


def test_comments_end_where_browsers_end_them():
    assert visible_text("a<!-- x --!>b<p>c") == "ab\n\nc"
    assert visible_text("<!-->shown<!--->too<!-- > no -->!<!-- open <p>no") == "showntoo!"


def test_hidden_and_closed_elements():
    page = "<div style='visibility:hidden'>no<b style='color:red; visibility: visible'>yes</b>no</div>"
    assert visible_text(page) == "yes"
    assert visible_text("<div style='display:none'>no<b style='visibility:visible'>no</b></div>a") == "a"
    assert visible_text("<details>no<summary>S</summary><p>no</details><details open><summary>T</summary>u</details>") == "S\nT\nu"
    assert visible_text("<dialog>no</dialog><dialog open>a</dialog>") == "a"


def test_blocks_in_preformatted_text():
    assert visible_text("<pre>\n<ul>\n<li>one</li>\n<li>two  x</li></ul>a\n\n  b\n\n</pre>c") == "- one\n- two  x\n\na\n\n  b\n\nc"
    assert visible_text("<pre><div>a</div><div>b</div></pre>") == "a\nb"


def test_cells_over_several_columns_and_rows():
    page = """<table><tr><th colspan=2>Both<th>Z<tr><td>long name<td>b<td>c<tr><td rowspan=2>r<td>1<td>2<tr><td>3<td>4
      <tr><td colspan=900>all of it in one line</table>"""
    assert visible_text(page).split("\n") == [
        "Both          Z", "long name  b  c", "r          1  2", "           3  4", "all of it in one line",
    ]
    wide = "<table><tr><td colspan=2>wider than both<td>x<tr><td>a<td>b<td>c</table>"
    assert visible_text(wide).split("\n") == ["wider than both  x", "a  b             c"]


def test_odd_pages(spark):
    pages = [None, "", "plain", "<", "<p", "a < b", "<ul><li>" * 500 + "deep", "<table><tr><td>" * 500 + "deep", "<div>" * 9000 + "deep", "</p></x>t"]
    pages += ["<form>a<textarea></textarea></form>b", "<p>&#1;</p>c"]
    frame = spark.createDataFrame([(k, p, 1) for k, p in enumerate(pages)], "page_id long, html string, text int")
    got = {r.page_id: r.text for r in extract_text(frame).collect()}
    assert (got[0], got[1], got[2], got[9]) == ("", "", "plain", "t")
    assert all("deep" in got[k] for k in (6, 7, 8)) and got[5] == "a < b"
    assert (got[10], got[11]) == ("a\nb", "c")
    assert extract_text(frame.where(F.lit(False))).count() == 0
