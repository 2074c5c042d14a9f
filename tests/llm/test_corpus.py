"""Corpus operators against brute-force versions on small rows made up here."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from strandline.llm import contamination, languages, near_duplicates, packing, pages, repeats, repetition, sharding, tokens, toxicity

WORDS = [f"w{i}" for i in range(400)]


def made_up_text(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


LONG = made_up_text(1, 300)
# Copies, a near copy, a shared passage, odd white space, repeated and null ids.
ROWS = [
    (1, LONG),
    (2, LONG),
    (3, LONG.replace("w7 ", "x7 ", 1)),
    (4, made_up_text(2, 120) + "\n" + LONG[:400] + "\n" + made_up_text(3, 60)),
    (5, "ÄÖ ä ö, Eins\tzwei  drei. <|endoftext|> vier"),
    (6, ""),
    (7, None),
    (8, "one two"),
    (9, "ab " * 5000),
    (9, made_up_text(4, 90)),
    (9, made_up_text(4, 90)),
    (None, LONG[:300]),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1, 2) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, n_words int, _text int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_benchmark_windows(spark, docs):
    items = [(1, " ".join(LONG.split()[5:40]).upper()), (2, "One, two"), (3, None), (4, ""), (5, "absent words")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    windows = collections.defaultdict(set)
    for i, t in items:
        w = word.findall(low(t))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(str(i))
    expected = []
    for i, t in ROWS:
        w, hit, found = word.findall(low(t)), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        expected.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    assert order(contamination.contamination_report(docs, bench).collect()) == order(expected)
    one, many = (order(contamination.find_benchmark_text(docs, bench, windows_per_block=n).collect()) for n in (10**6, 50))
    assert one == many
    assert not contamination.contamination_report(docs, bench.limit(0)).where("contaminated").count()


def test_shards_are_stable(spark, docs):
    rows = sharding.shard_documents(docs, 24).collect()
    assert len(rows) == len(ROWS)
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    ids = spark.range(20000)
    counts = ids.groupBy(sharding.jump_shard(ids["id"], 50).alias("s")).count().collect()
    assert len(counts) == 50 and all(250 < r["count"] < 550 for r in counts)


def test_pages():
    page = """<html lang="en"><head><title>t</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class="ad">Buy</div>
    <article><header><h1>A &amp; B</h1></header><script>var x = "</p>";</script><p>One<br>two <b>th</b>ree &lt;x&gt;<p>Last
    line</p><div class="comments"><p>First!</p></div></article><footer>&copy;</footer></body></html>"""
    assert pages.main_text(page) == "A & B\n\nOne two three <x>\n\nLast line"
    assert pages.main_text("") == "" and pages.main_text("plain <b>text") == "plain text"


@pytest.mark.parametrize("wrapper", ["layout has-sidebar", "no-sidebar", "with-header", "sidebar", "header menu"])
@pytest.mark.parametrize("name", ["article", "main"])
def test_pages_keep_articles_in_any_wrapper(wrapper, name):
    page = f'<body><div class="{wrapper}"><{name}><div class="post-header"><h1 class="header">Title</h1></div><p>Text</{name}></div><div class="site-footer">Foot</div>'
    assert pages.main_text(page) == "Title\n\nText"


def test_pages_without_article_keep_wrapped_text():
    page = '<div id="page" class="layout has-sidebar"><div class="article-header"><h1>Title</h1></div><p>Text</p><div class="sidebar">Side</div></div>'
    assert pages.main_text(page) == "Title\n\nText"


def test_pages_drop_marked_paragraphs_items_and_cells():
    page = """<article><p class="ad">Buy<p>One</p><ul><li class='share'>Share<p>it</p><li>Two</ul><dl><dt>Three<dd id=promo>Now<dd>Four</dl>
    <table><tr><td id="sidebar">Side<td>Five<tr class="ad"><td>Buy<tr><td>Six</table><p class="ad">Buy <span>more</span></p>Seven
    <p data-id="ad" title="class=ad">Eight</p></article>"""
    assert pages.main_text(page).split() == ["One", "Two", "Three", "Four", "Five", "Six", "Seven", "Eight"]
    assert pages.main_text("<article>Text</article><div class='related'><article>Other</article></div>") == "Text"


@pytest.mark.parametrize("tag", ['<p class="a"">', "<p title=don't>", '<p "x" class = a>', "<p title='>'>", '<p data-a="1"data-b=">">'])
def test_pages_read_attributes_as_browsers_do(tag):
    assert pages.main_text(f"<article>{tag}Hello</p><p>it's \"there\"</p></article>") == 'Hello\n\nit\'s "there"'


def test_pages_with_open_quotes_and_tags():
    assert pages.main_text('<p class="a>Hello</p><p>there') == "Hello\n\nthere"
    assert pages.main_text("1 < 2 <p>Hello <b") == "1 < 2\n\nHello"


def test_pages_drop_what_a_host_repeats(spark):
    page = '<body><div class="x"><p>Our shop is great</p></div><div><p>Text {}</p><p>Often said</p>{}</div></body>'
    rows = [(i, f"https://A.org/{i}", page.format(i, "<p>Half</p>" if i % 2 else "")) for i in range(8)]
    rows += [(8, "http://a.org:80/8", "<article><p>Our shop is great</p></article>"), (9, "http://b.org", page.format(9, "")), (10, None, page.format(9, ""))]
    rows += [(11 + i, "http://copies.org/", page.format(1, "")) for i in range(9)]
    got = {r.page_id: r.text for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(8)] == [f"Text {i}" + "\n\nHalf" * (i % 2) for i in range(8)]
    assert got[8] == "Our shop is great" and got[9] == got[10] == "Our shop is great\n\nText 9\n\nOften said"
    assert {got[11 + i] for i in range(9)} == {"Our shop is great\n\nText 1\n\nOften said"}


@pytest.mark.parametrize("inside", ['<span class="ad">Buy <b>now</b></span>', "<button>Share</button>", '<span class="ad"><div>Buy<p>now</div></span>', '<a id=share><a>x</a>y</a>'])
def test_marked_elements_do_not_split_a_paragraph(inside):
    assert pages.main_text(f"<article><p>Alpha {inside} beta <i>gamma</i></p>Delta</article>") == "Alpha beta gamma\n\nDelta"


@pytest.mark.parametrize("name", ["post-comments", "newsletter-signup", "adsbygoogle", "cookie-consent-overlay", "user_comments", "article-share-buttons"])
def test_pages_drop_compound_marks(name):
    assert pages.main_text(f'<article><p>Text</p><div class="x {name}">Other</div></article>') == "Text"


def test_near_duplicates(docs):
    def shingles(t):
        w = (t or "").lower().encode().split()
        return {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()

    sets = [shingles(t) for _, t in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    least = lambda g: min((ROWS[i][0] for i in range(len(ROWS)) if group[i] == g and ROWS[i][0] is not None), default=None)
    expected = [(d, len(sets[i]), least(group[i]), d == least(group[i])) for i, (d, _) in enumerate(ROWS)]
    assert order(near_duplicates.near_duplicates(docs, 3, 85).collect()) == order(expected)


def test_large_group_of_near_copies(spark):
    """Several blocks of one bucket are compared; each copy has its own edits."""
    base = made_up_text(9, 60).split()
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        words = list(base)
        for k in rng.integers(0, 60, 1 + i % 4):
            words[k] = f"new{i}x{k}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(t.split()[k : k + 3]) for k in range(58)} for _, t in rows]
    label = list(range(300))
    find = lambda x: x if label[x] == x else find(label[x])
    for i in range(300):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                label[b] = a
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: find(i) for i in range(300)}


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults in made-up texts.
    bad = ["vileword", "nastyword", "rudeword"]
    rows = []
    for i in range(600):
        words = made_up_text(100 + i, 150).split()
        if i % 4 == 0:
            words[20:60:10] = np.random.default_rng(i).choice(bad, 4)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (None, None, None), (9999, "", 1)], "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    assert len(found) == 602 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    unlabelled = toxicity.score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0))
    assert {r.score for r in unlabelled.collect()} == {0.0}


def test_packing_places_every_token_once(docs, tokenizer):
    rows = packing.pack_documents(docs, tokenizer).collect()
    library = tokens.load_tokenizer(tokens.read_definition(tokenizer))
    expected = []
    for i, t in ROWS:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(i, k, k * 2048, len(ids[k * 2048 : (k + 1) * 2048]), zlib.crc32(ids[k * 2048 : (k + 1) * 2048])) for k in range(-(-len(ids) // 2048))]
    assert order(tuple(r)[:5] for r in rows) == order(expected)
    full = collections.defaultdict(list)
    for r in rows:
        full[r.sequence_id].append((r.offset, r.length))
    for places in full.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_patterns_use_the_histogram_up():
    rng = np.random.default_rng(2)
    histogram = {int(x): int(n) for x, n in zip(rng.choice(np.arange(1, 257), 90, False), rng.integers(1, 900, 90))}
    used = collections.Counter()
    patterns = packing.plan_patterns(histogram, 256)
    for pattern, times in patterns:
        assert sum(k * n for k, n in pattern.items()) <= 256
        for k, n in pattern.items():
            used[k] += n * times
    assert used == histogram
    wanted = np.zeros(257, np.int64)
    for k, n in histogram.items():
        wanted[k] = n
    assert sum(n for _, n in patterns) <= 1.01 * len(packing._best_fit(wanted, 256))


def test_languages(spark):
    rows = [(i, made_up_text(i, 80) if i % 2 else made_up_text(i, 80).replace("w", "ö"), "b" if i % 2 else "a") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    records = spark.createDataFrame([(1, "w1 w2 w3 w4", "b", None, "h", "d"), (2, "ö1 ö2 ö3 ö4", None, "x", "h", "d"), (3, None, None, None, None, None)], "id long, text string, declared string, suffix string, host string, domain string")
    found = {r.id: r.language for r in languages.identify_languages(records, languages.sample_likelihoods(table)).collect()}
    assert (found[1], found[2]) == ("b", "a") and 3 in found


def test_repeated_passages(docs):
    last = (1 << 63) - 1
    texts = [(last if i is None else i, (t or "").encode()) for i, t in ROWS]
    first = {}
    for i, t in texts:
        for k in range(len(t) - 49):
            first[t[k : k + 50]] = min(i, first.get(t[k : k + 50], last))
    expected = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = True
        left = bytes(b for b, g in zip(t, gone) if not g)
        expected.append((None if i == last else i, len(t), int(gone.sum()), int((gone[:-1] & ~np.insert(gone[:-2], 0, False)).sum()) if t else 0, left))
    found = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert order((*r[:4], bytes(r[4])) for r in found) == order(expected)


def test_token_counts(docs, tokenizer):
    library = tokens.load_tokenizer(tokens.read_definition(tokenizer))
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 2048) for i, t in ROWS]
    assert order(tokens.count_tokens(docs, tokenizer).collect()) == order(expected)


def test_longest_repeats():
    rng = np.random.default_rng(8)
    for n in (0, 1, 2, 30, 60):
        x = rng.integers(0, 3, n).astype(np.uint64)
        common = lambda i, j: next((k for k in range(n) if max(i, j) + k >= n or x[i + k] != x[j + k]), n)
        assert repetition.longest_repeats(x).tolist() == [max((common(i, j) for j in range(n) if j != i), default=0) for i in range(n)]


def test_repetition_keeps_columns(docs):
    assert repetition.keep_varied(docs).columns == docs.columns
    kept = {r.doc_id for r in repetition.repetition_report(docs).where("kept").collect()}
    assert kept == {1, 2, 3, 4, 9, None}


@pytest.mark.parametrize(
    "job",
    [
        lambda d, t: contamination.contamination_report(d, d.selectExpr("doc_id item_id", "text")),
        lambda d, t: sharding.shard_documents(d, 24),
        lambda d, t: pages.extract_pages(d.selectExpr("doc_id page_id", "text url", "text html")),
        lambda d, t: near_duplicates.near_duplicates(d),
        lambda d, t: toxicity.score_toxicity(d, d.selectExpr("doc_id", "1 toxic")),
        lambda d, t: packing.pack_documents(d, t),
        lambda d, t: repeats.remove_repeats(d),
        lambda d, t: tokens.count_tokens(d, t),
        lambda d, t: repetition.repetition_report(d),
    ],
)
def test_empty_tables(docs, tokenizer, job):
    assert job(docs.limit(0), tokenizer).collect() == []
