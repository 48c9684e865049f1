"""Text operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cellarlab.llm import bpe, leaks, near, pages, passages, quality, rules, shards, toxicity
from cellarlab.llm.words import NOT_ALNUM, SPACE, lowest, runs, words
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def _texts(seed: int = 1) -> list[tuple]:
    """Invented documents: random words, copies, edited copies, shared passages, and odd rows."""
    draw = random.Random(seed)
    make = lambda n: " ".join(draw.choice("abcdefgh") * draw.randint(1, 3) + str(draw.randint(0, 60)) for _ in range(n))
    shared = make(70)
    rows = [(i, make(draw.randint(1, 200))) for i in range(30)]
    rows += [(30 + i, rows[i][1]) for i in range(5)]
    rows += [(40 + i, rows[i][1].replace(" ", "\n", 1) + " end") for i in range(10)]
    rows += [(60 + i, f"{make(20)} {shared} {make(9)}") for i in range(6)]
    rows += [(70, None), (71, ""), (72, " \t\n "), (73, "One"), (74, "one"), (75, "é " * 90), (76, "na " * 400), (77, "x" * 5000)]
    return [(i, t, i % 3) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    """The column ``spans`` clashes with what the operators use inside."""
    return spark.createDataFrame(_texts(), "doc_id long, text string, spans int").repartition(4)


def _by_id(frame, *columns) -> dict:
    return {r[0]: tuple(r[1:]) for r in frame.select(*columns).collect()}


@pytest.mark.parametrize(("lower", "gaps", "pattern"), [(False, SPACE, WORD), (True, NOT_ALNUM, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")])
def test_words_match_a_regular_expression(lower, gaps, pattern):
    texts = [t for _, t, _ in _texts()] + ["a" * 200_000 + " b", "Ab ab"]
    found = words(pa.array(texts), lower, gaps)
    seen: dict[bytes, int] = {}
    for text, a, b in zip(texts, found.first, found.first[1:], strict=False):
        own = [bytes(found.data[s:e]).decode() for s, e in zip(found.start[a:b], found.end[a:b], strict=True)]
        assert own == re.findall(pattern, text or "")
        for word, value in zip(own, found.hash[a:b].tolist(), strict=True):
            assert seen.setdefault(word.lower() if lower else word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_runs_and_minima():
    values = np.random.default_rng(0).integers(0, 9, 80, np.uint64)
    for n in (1, 2, 3, 7, 50, 80):
        hashes, low = runs(values, n), lowest(values, n)
        same = {}
        for i in range(81 - n):
            assert low[i] == values[i : i + n].min()
            assert same.setdefault(values[i : i + n].tobytes(), hashes[i]) == hashes[i]
    assert len(runs(values, 81)) == 0


def test_passages_keep_the_smallest_id(docs):
    n, holder, expected = 20, {}, {}
    split = {i: re.findall(WORD, t or "") for i, t, _ in _texts()}
    for i, own in split.items():
        gone = [False] * len(own)
        for k in range(len(own) - n + 1):
            if holder.setdefault(tuple(own[k : k + n]), i) < i:
                gone[k : k + n] = [True] * n
        expected[i] = len(own), sum(gone), " ".join(w for w, g in zip(own, gone, strict=True) if not g)
    found = _by_id(passages.remove_repeated_passages(docs, n), "doc_id", "n_words", "n_removed", F.coalesce("text", F.lit("")))
    assert found == expected
    assert sum(x[1] for x in expected.values()) > 300


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text, _ in _texts():
        own = re.findall(WORD, (text or "").lower())
        sets[i] = {tuple(own[k : k + 3]) for k in range(len(own) - 2)} if len(own) > 2 else {tuple(own)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = _by_id(near.near_duplicates(docs, 3, 0.8), "id", "n_shingles", "component_id")
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert found[73][1] == found[74][1] == 73


def test_benchmark_passages_are_found(spark, docs, monkeypatch):
    texts = dict((i, t) for i, t, _ in _texts())
    items = [("a", " ".join(texts[3].split()[2:30])), ("b", "ONE"), (None, texts[60]), ("a", texts[8]), ("c", None), ("d", "?!")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    phrase: dict[tuple, set] = {}
    for name, text in items:
        own = re.findall(pattern, (text or "").lower())
        for k in range(max(1, len(own) - 9) if own else 0):
            phrase.setdefault(tuple(own[k : k + 10]), set()).add(name)
    expected = {}
    for i, text in texts.items():
        own, names = re.findall(pattern, (text or "").lower()), set()
        hit = [False] * len(own)
        for width in {len(p) for p in phrase}:
            for k in range(len(own) - width + 1):
                if tuple(own[k : k + width]) in phrase:
                    names |= phrase[tuple(own[k : k + width])]
                    hit[k : k + width] = [True] * width
        expected[i] = len(own), sum(hit), sorted(names - {None})
    for size in (leaks.PHRASE_BYTES, 10):  # also in many steps
        monkeypatch.setattr(leaks, "PHRASE_BYTES", size)
        assert _by_id(leaks.remove_benchmark_passages(docs, benchmark), "doc_id", "n_words", "n_hit", "items") == expected
    assert expected[73][1] == 1 and expected[60][1] > 10


def test_benchmark_stays_out_of_the_driver(spark, docs, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("phrases are built in tasks")

    benchmark = docs.select(F.col("doc_id").alias("item_id"), "text").repartition(16)
    whole = _by_id(leaks.remove_benchmark_passages(docs, benchmark), "doc_id", "n_hit", "items")
    monkeypatch.setattr(type(benchmark), "toLocalIterator", refuse)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", refuse)
    total = benchmark.agg(F.sum(F.length("text"))).first()[0]
    monkeypatch.setattr(leaks, "PHRASE_BYTES", total // 2)
    names = leaks._blocks(benchmark.select(F.col("item_id").cast("string").alias("name"), "text"), 10)
    assert 2 <= len(names) <= 6 and all(isinstance(n, str) for n in names)
    assert _by_id(leaks.remove_benchmark_passages(docs, benchmark), "doc_id", "n_hit", "items") == whole


def test_encoding_equals_the_public_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    codec = bpe.Codec(open(path, encoding="utf-8").read())
    odd = ["it's  a\n\n b<|endoftext|> c", "  x\x1c\x85 1²½", "é́ 日本 🙂🙂", "<|endoftext|>" * 2, "a" * 3000]
    for text in odd:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)
    found = _by_id(bpe.decode(bpe.encode(docs, path), path), "doc_id", "decoded")
    assert found == {i: (t or "",) for i, t, _ in _texts()}


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "same" if i % 3 else f"t{i}", 1 + i % 50) for i in range(3000)] + [(None, None, None)] * 2
    frame = spark.createDataFrame(rows, "id long, text string, size long")
    found = shards.assign_shards(frame, 4, F.col("size"), F.col("text"), F.col("id"), ranges=64).collect()
    size, places = Counter(), {}
    for r in found:
        size[r.shard] += r["size"] or 0
        places.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 3002 and max(size.values()) - min(size.values()) <= 100
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_article_text():
    # an invented page with the places that don't belong to an article
    page = """<html><head><title>no</title></head><body><header>Site</header><nav><a>no</a></nav><div class="cookie-notice">no</div>
      <div class="wrap"><h2>A &lt;b&gt; &amp;amp;</h2><p>One <a href="x>y">two</a><br>three<p>Four</p><script>no</script><!-- no --></div>
      <div id="comments"><p>no</p></div><aside>no</aside><form>no</form><footer>no</footer>"""
    kept = set(pages.article_slots(pages.stream(page)))
    assert [b for slot, b in pages.slots(page) if slot in kept] == ["A <b> &amp;", "One two three", "Four"]


@pytest.mark.parametrize(
    "page",
    [
        '<body class="has-sidebar"><div class="sidebar"><p>no</div><article><h1>Title</h1><p>The text of it</article>',
        '<body class="search sticky-header"><div><h1>Title</h1><p>The text of it</div>',
        '<div class="layout no-banner"><div class="banner">no</div><h1>Title</h1><p>The text of it</div>',
        '<div class="banner-layout"><nav>no</nav><div><h1>Title</h1><p>The text of it</div></div>',
        '<article class="post comments-open"><h1>Title</h1><p>The text of it<div class="ad">no</div></article>',
        '<article class="post tag-social"><h1>Title</h1><p>The text of it</article><div class="comments"><article><p>no, though this is much longer</article></div>',
        '<form id="page"><nav>no</nav><div><h1>Title</h1><p>The text of it</div></form>',
        '<form><main><h1>Title</h1><p>The text of it</main></form><div><p>no, though this is much longer</div>',
        '<div><h1>Title</h1><p>The text of it</div><div id="comments"><p>no, though this is longer</div><form><p>no</form>',
        '<div>Title<p>The text of it</div>',
    ],
)
def test_names_of_a_layout_keep_its_article(page):
    # invented pages whose layout is named after, or holds, places apart
    kept = set(pages.article_slots(pages.stream(page)))
    assert [b for slot, b in pages.slots(page) if slot in kept] == ["Title", "The text of it"]


def test_pages_without_an_article_are_empty():
    assert pages.article_slots(pages.stream('<nav>no</nav><div class="ad">An invented advert</div><article></article><footer>no</footer>')) == []


def test_pages_of_a_host_share_a_wrapper(spark, monkeypatch):
    body = lambda k: "<body><nav>menu</nav><article><h1>T</h1>" + "".join(f"<p>p{i}</p>" for i in range(k)) + "</article>"
    rows = [(k, "http://h.example/x", body(k)) for k in range(5)] + [(5, None, None), (6, "", "")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    wrapper = [s[:3] for s in __import__("json").loads(pages.wrappers(frame).where("host = 'h.example'").first()[1])]
    assert wrapper == [["body>nav", False, False], ["body>article>h1", False, False], ["body>article>p", True, True]]
    for size in (pages.BROADCAST_BYTES, 0):
        monkeypatch.setattr(pages, "BROADCAST_BYTES", size)
        found = _by_id(pages.extract_text(frame), "page_id", "text")
        assert found == {k: ("\n\n".join(["T", *(f"p{i}" for i in range(k))]),) for k in range(5)} | {5: ("",), 6: ("",)}


def test_layouts_of_a_host_keep_their_articles(spark, monkeypatch):
    # invented pages: marked and unmarked ones, a rare layout beside long lists, and sites without an address
    links = "<ul>" + "<li>some link</li>" * 9 + "</ul>"
    marked, plain = "<body><div>x</div><article><p>marked text</article>", "<body><div>x</div><section><p>plain text of a page</section>"
    usual, rare = f"<body>{links}<div><p>{'usual text ' * 40}</div>", f"<body>{links}<section><p>{'rare text ' * 40}</section>"
    rows = [("http://a.example/", marked, "marked text"), ("http://a.example/", plain, "plain text of a page"), (None, marked, "marked text"), (None, plain, "plain text of a page")]
    rows += [("http://b.example/", usual, ("usual text " * 40).strip())] * 9 + [("http://b.example/", rare, ("rare text " * 40).strip())]
    frame = spark.createDataFrame([(k, *r[:2]) for k, r in enumerate(rows)], "page_id long, url string, html string")
    for size in (pages.BROADCAST_BYTES, 0):
        monkeypatch.setattr(pages, "BROADCAST_BYTES", size)
        assert _by_id(pages.extract_text(frame), "page_id", "text") == {k: (r[2],) for k, r in enumerate(rows)}


def _judged(spark):
    """Invented good prose and junk, with labels; ``toxic`` texts hold one made-up insult."""
    draw = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        good, toxic = int(i % 3 > 0), int(i % 5 == 1)
        own = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(60)]
        if toxic:
            own[draw.randrange(60)] = "zorgle"
        text = "\n".join(" ".join(own[k : k + 12]).capitalize() + "." for k in range(0, 60, 12)) if good else " | ".join(w.upper() + "!!" for w in own)
        rows.append((i, text))
        labels.append((i, good, toxic))
    return spark.createDataFrame(rows + [(900, None), (901, "")], "id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_learn_held_out_labels(spark):
    docs, labels = _judged(spark)
    truth = {r[0]: (r[1], r[2]) for r in labels.collect()}
    for k, found in enumerate((quality.quality_scores(docs, labels, held_out=1), toxicity.toxicity_scores(docs, labels, held_out=0))):
        scores = dict(found.collect())
        assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
        unseen = found.where(F.crc32(F.col("id").cast("string").cast("binary")) % (3, 5)[k] == (1, 0)[k]).collect()
        right = [(s >= 0.5) == truth[i][k] for i, s in unseen if i in truth]
        assert np.mean(right) > 0.95


def test_quality_rules_keep_prose(spark):
    docs, labels = _judged(spark)
    truth = {r[0]: r[1] for r in labels.collect()}
    kept = _by_id(rules.judge(docs, rules.line_model(docs, labels)), "id", "kept", "n_words", "base_failed")
    assert np.mean([kept[i][0] == bool(good) for i, good in truth.items()]) > 0.97
    assert kept[900] == kept[901] == (False, 0, True)
    counts = rules.judge(spark.createDataFrame([(1, "a b\na b\n\n#x é |\na b ")], "id long, text string"), None).first()
    assert (counts.n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines, counts.n_repeat_words) == (9, 10, 2, 1, 0)


def test_long_lists_lose_no_link(spark):
    """A family (made up here) too large for pairs, with members that only another edited copy resembles."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]

    def edited(text, n):
        text = list(text)
        for at in rng.sample(range(len(text)), n):
            text[at] = f"e{rng.random()}"
        return text

    texts = [edited(base, rng.choice([1, 2, 3])) for _ in range(60)] + [edited(base, 5) for _ in range(20)]
    texts += [edited(t, 2) for t in texts[60:]]
    sets = [{tuple(t[i : i + 3]) for i in range(len(t) - 2)} for t in texts]
    want = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b in range(a):
                if want[a] != want[b] and 100 * len(x & sets[b]) >= 85 * len(x | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
        if all(want[w] == w for w in want):
            break
    found = near.near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), 3, 0.85)
    assert {r.id: r.component_id for r in found.collect()} == dict(enumerate(want))


def test_members_with_too_different_edits_are_not_paired(spark):
    """Members of a family (made up here) that share edits, but differ from each other by more than similar sets may."""
    rng = random.Random(7)
    base, new = range(150), range(1000, 1060)

    def edited(n):
        return set(base) - set(rng.sample(base, n)) | set(rng.sample(new, n))

    sets = [set(base)] + [edited(13) for _ in range(30)] + [edited(30) for _ in range(30)]
    twin = sorted(sets[1] - {min(sets[1])} | {2000})
    sets.append(set(twin))
    apart = spark.createDataFrame([(1, i, 150, int(i == 0), i, len(sets)) for i in range(len(sets))], "value long, id long, n long, weight long, group long, size long")
    members = spark.createDataFrame([(i, bytearray(np.array(sorted(s), np.uint64).tobytes())) for i, s in enumerate(sets)], "id long, members binary")
    pairs = {tuple(sorted((r.a, r.b))) for r in near._by_edits(apart, members, 0.85).collect()}
    assert (1, 61) in pairs
    assert not [p for p in pairs if abs(len(sets[p[0]] ^ sets[0]) - len(sets[p[1]] ^ sets[0])) > 300 * 0.15 / 1.85]
