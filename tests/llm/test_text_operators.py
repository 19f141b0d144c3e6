"""Text operators on small rows that are made up for these tests, secrets and markup included."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voxcell.llm import bpe, compression_quality, html_text, language_id, mixing, quality_rules
from voxcell.llm.html_text import main_text, main_text_column
from voxcell.llm.licenses import find_licenses, licenses_column
from voxcell.llm.url_filter import judge_urls

ODD_TEXTS = [None, "", " \n\t", "1234 !!", "é", "a", "word " * 100_000, "x" * 50_000, "same line\nsame line"]


@pytest.fixture(scope="module")
def odd(spark):
    """Texts at the edge of what occurs, twice each, with columns whose names operators use themselves."""
    rows = [(n // 2 or None, t, None if n % 3 == 0 else "en", None if n % 4 == 0 else "s", n) for n, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, score int").withColumns(
        {name: F.lit("own") for name in ("topic", "weight", "m", "row", "point", "n_words", "id")})


def prose(words: list[str], n: int, seed: int) -> str:
    chosen = random.Random(seed).choices(words, k=n)
    return " ".join(w + "," * (i % 9 == 5) + "." * (i % 13 == 12) for i, w in enumerate(chosen))


ENGLISH = "the house stands where river and road meet while children walk through their morning with books".split()
GERMAN = "das haus steht wo fluss und strasse sich treffen während kinder durch ihren morgen gehen mit büchern".split()


# --- byte-level BPE -----------------------------------------------------------------------------------------------

def test_bpe_gives_the_ids_of_the_tokenizers_library():
    model = bpe.read_model()
    ours, library = bpe.vocabulary(model), Tokenizer.from_str(model)
    random.seed(5)
    parts = [" ", "  ", "\n", "\t", "a", "aaa", "the", "ing", "é", "日本", "<|endoftext|>", "1", "½", "'s", "'ll", "!!!", "__", "\xa0",
             "😀", "\r\n", "----", "000", "\x1c", "http://", "\x00", "े", "Token"]
    tokens = [t.decode("utf-8", "ignore") for t in ours.bytes]
    texts = ["".join(random.choices(parts, k=random.randrange(15))) for _ in range(3000)]
    texts += ["".join(random.choices(tokens, k=3)) for _ in range(3000)] + ["ab" * 5000, " " * 3000]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = np.frombuffer(ours.encode(text), np.int32).tolist()
        assert ids == expected.ids, text
        assert ours.decode(ids) == text
    assert ours.decode([220, 50256, 128]) == library.decode([220, 50256, 128], skip_special_tokens=False)


def test_bpe_columns_round_trip(odd):
    model = bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = odd.select("text", bpe.encode_column(F.col("text"), model).alias("ids"))
    rows = ids.select("text", bpe.decode_column(F.col("ids"), model).alias("back")).collect()
    assert len(rows) == len(ODD_TEXTS) * 2
    assert all(r.back == (r.text or "") for r in rows)


def test_missing_and_empty_ids_decode_to_nothing(spark):
    model = bpe.read_model()
    known = bpe.vocabulary(model)
    ids = [None, known.encode_piece("one").tolist(), [], None, known.encode_piece("two").tolist()]
    rows = spark.createDataFrame(list(enumerate(ids)), "n int, ids array<int>").coalesce(1)
    found = rows.select("n", bpe.decode_column(F.col("ids"), model).alias("text")).orderBy("n").collect()
    assert [r.text for r in found] == ["", "one", "", "", "two"]


# --- languages ----------------------------------------------------------------------------------------------------

def test_languages_are_told_apart(spark, odd):
    docs = spark.createDataFrame([(prose(w, 80, s), lang) for s in range(20) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"))],
                                 "text string, lang string")
    profiles = language_id.learn_profiles(docs)
    assert profiles.langs == ["de", "en"]
    for seed in range(100, 120):
        assert profiles.nearest(prose(ENGLISH, 30, seed))[0] == "en"
        assert profiles.nearest(prose(GERMAN, 30, seed))[0] == "de"
    assert [profiles.nearest(t)[0] for t in ODD_TEXTS[:4]] == ["und"] * 4
    assert profiles.nearest("日本語")[1] == 0
    kept = language_id.keep_identified(odd, profiles)
    assert kept.columns == odd.columns and kept.where("text is null").count() == 0


def test_profile_distance_by_hand():
    grams = [g.tolist() for g in language_id.ngrams("Ab 1b")]
    gap, a, b, bits = language_id.GAP, ord("a"), ord("b"), language_id.BITS
    two = lambda x, y: x << bits | y
    assert sorted(grams[0]) == sorted([a, b, b, two(gap, a), two(a, b), two(b, gap), two(gap, b), two(b, gap),
                                       gap << 2 * bits | two(a, b), a << 2 * bits | two(b, gap), gap << 2 * bits | two(b, gap)])


def test_no_language_is_learned_from_nothing(odd):
    profiles = language_id.learn_profiles(odd.limit(0))
    assert profiles.nearest("text") == ("und", 0.0)
    assert language_id.keep_identified(odd, profiles).count() == 0


# --- quality ------------------------------------------------------------------------------------------------------

def test_measures_match_a_plain_count():
    random.seed(2)
    for _ in range(300):
        text = "".join(random.choices(["a", "b", "É", " ", " ", "\n", "#", "|", "\xa0", "\v"], k=random.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i:i + 3])] > 1}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert quality_rules.measure(text)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                                   len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def labelled(spark):
    """Prose and the same prose full of symbols, with labels; some rows have none."""
    rows = [(i, prose(ENGLISH + GERMAN + [f"w{i}x{k}" for k in range(40)], 90, i)) for i in range(300)]
    rows = [(i, t.replace(" ", "## ") if i % 5 == 0 else t) for i, t in rows]
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(0, 300) if i % 3], "doc_id bigint, quality int, toxic int")
    return spark.createDataFrame(rows, "doc_id bigint, text string"), labels


def test_forest_keeps_good_documents_and_finds_bad_ones(labelled, odd):
    docs, labels = labelled
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs, labels).collect()}
    good = {i for i in range(300) if i % 5}
    assert len(good - kept) <= 5 and not kept - good
    assert quality_rules.keep_good_documents(odd, labels.limit(0)).columns == odd.columns
    assert quality_rules.keep_good_documents(docs.limit(0), labels).count() == 0


def test_compression_scores_rank_held_out_documents(labelled, odd):
    docs, labels = labelled
    model = compression_quality.build_dictionaries(docs, labels)
    found = docs.select("doc_id", model.difference_column(F.col("text")).alias("difference"))
    compression_quality.calibrate(model, found, labels)
    scores = {r.doc_id: r.score for r in found.select("doc_id", model.score_column(F.col("difference")).alias("score")).collect()}
    unseen = [i for i in range(0, 300, 3)]
    assert min(scores[i] for i in unseen if i % 5) > max(scores[i] for i in unseen if i % 5 == 0)
    for row in odd.select(model.score_column(model.difference_column(F.col("text"))).alias("s")).collect():
        assert 0 <= row.s <= 1
    empty = compression_quality.build_dictionaries(docs, labels.limit(0))
    compression_quality.calibrate(empty, found, labels.limit(0))
    assert docs.select(empty.score_column(empty.difference_column(F.col("text")))).count() == 300


def test_isotonic_shares_never_fall():
    centres, shares = compression_quality.rising_shares(np.arange(5.0), np.array([0, 2, 1, 4, 4]), np.array([4, 4, 4, 4, 4]))
    assert shares.tolist() == [0, 0.375, 1] and centres.tolist() == [0, 1.5, 3.5]


# --- mixing -------------------------------------------------------------------------------------------------------

def test_raking_meets_all_margins(spark):
    cells = spark.createDataFrame([("a", "x", 90), ("a", "y", 10), ("b", "x", 20), ("b", None, 80), ("c", "x", 0)],
                                  "source string, lang string, tokens bigint")
    targets = {"source": spark.createDataFrame([("a", 1.0), ("b", 1.0), ("gone", 5.0)], "level string, target double"),
               "lang": spark.createDataFrame([("x", 2.0), ("y", 1.0), (None, 1.0)], "level string, target double")}
    rows = mixing.rake(cells, targets, tolerance=1e-9).rows.collect()
    weight = lambda **wanted: sum(r.weight for r in rows if all(r[k] == v for k, v in wanted.items()))
    assert weight(source="a") == pytest.approx(0.5, abs=1e-6) and weight(lang="x") == pytest.approx(0.5, abs=1e-6)
    assert weight(lang=None) == pytest.approx(0.25, abs=1e-6)
    # fitting keeps the odds ratio of cells that both margins share
    assert weight(source="b", lang="x") == pytest.approx(0.25, abs=1e-6)


def test_chances_add_up_to_the_wanted_share(spark):
    cells = spark.createDataFrame([(100, 0.9), (1000, 0.1)], "tokens bigint, weight double")
    rows = {r.tokens: r.chance for r in mixing.with_chances(cells, 0.5).collect()}
    assert rows[100] == 1 and rows[1000] == pytest.approx(0.45, abs=1e-3)


def test_mixture_of_odd_rows(odd):
    kept = mixing.sample_mixture(odd)
    assert kept.columns == odd.columns and kept.where("trim(text) = ''").count() == 0
    assert mixing.sample_mixture(odd.limit(0)).count() == 0


# --- pages, licenses, addresses -----------------------------------------------------------------------------------

PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
<nav><ul><li><a href=/a>Menu</a></ul></nav><div class="cookie-notice">We use cookies, yes.</div>%s
<div class="sidebar"><p>Aside, with commas, many, many of them, here.</p></div><form>Name <input></form>
<section id="comments"><article><p>I, for one, liked it, a lot, really, truly.</p></article></section>
<script>var x = "</p><p>no";</script><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("body", [
    '<article><h1>Title</h1><p>One &amp; two,\n <b>three</b><br>four.<p>Five.</p><div class="ad">Buy</div></article>',
    '<div class="content"><h1>Title</h1><p>One &amp; two, three four.</p><p>Five.</p></div>',
    "<main><h1>Title</h1><p>One &amp; two, <i>three</i> four.</p><!-- <p>no</p> --><ul class=menu><li><a>x</a></li></ul>Five.</main>",
])
def test_article_is_found(body):
    assert main_text(PAGE % body) == "Title\nOne & two, three four.\nFive."


COMMENTS = '<section class="comments">%s</section>' % ("<article><footer>by x</footer><p>I, for one, liked it, really, a lot.</p></article>" * 12)


@pytest.mark.parametrize("body,text", [
    ("<article><h1>Title</h1><p>Short.</p></article>" + COMMENTS, "Title\nShort."),
    ("<article><h1>Title</h1><p>Short.</p>" + COMMENTS + "</article>", "Title\nShort."),
    ("<div><h1>Title</h1><p>Short.</p></div>" + COMMENTS, "Title\nShort."),
    ("<form><header>Site</header><nav>Menu</nav><div><h1>Title</h1><p>One, two.</p></div><input><button>Go</button></form>", "Title\nOne, two."),
    ("<form><article><p>One, two.</p><select><option>a</select></article></form>", "One, two."),
    ("<header>Site</header><article><header><h1>Title</h1></header><p>One.</p><footer>us</footer></article>", "Title\nOne."),
    ("<article><p>One.</p><ul><li><a href=a>Source</a></li><li><a href=b>Other</a></li></ul></article>", "One.\nSource\nOther"),
    ('<div class="has-sidebar"><div><h2>Title</h2><p>One, two.</p></div><div class="sidebar">Aside</div></div>', "Title\nOne, two."),
])
def test_what_belongs_to_an_article(body, text):
    assert main_text(f"<html><body>{body}</body></html>") == text


def test_unclosed_tags_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        assert main_text("<div><p>a" * n).count("a") == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(20_000) < 40 * max(seconds(2000), 0.01)


def test_points_halve_with_every_level():
    """Against the definition: each text's points, times one half for every block between it and the element."""
    random.seed(6)

    def grow(depth):
        if depth == 0 or random.random() < 0.3:
            return f"<p>{'word, ' * random.randrange(1, 30)}</p>"
        return f"<div>{''.join(grow(depth - 1) for _ in range(random.randrange(1, 4)))}</div>"

    for _ in range(50):
        parser = html_text.TreeParser()
        parser.feed(grow(4))
        html_text._measure(parser.nodes)
        for node in (n for n in parser.nodes if n.tag == "div"):
            expected = 0.0
            for p in (n for n in parser.nodes if n.tag == "p" and node in n.above()):
                text = p.items[0].strip()
                expected += (min(len(text) / 100, 3) + text.count(",") + 1) / 2 ** (p.depth - node.depth - 1)
            assert node.score == pytest.approx(expected)


def test_pages_without_structure(odd):
    assert [main_text(h) for h in (None, "", "plain  text", "<p>a<p>b", "<ul><li>a<li>b</ul>", "<p>&lt;b&gt; &#65;")] == [
        "", "", "plain text", "a\nb", "a\nb", "<b> A"]
    assert main_text("<div>" * 3000 + "deep") == "deep"
    assert odd.select(main_text_column(F.col("text")).alias("t")).where("t is null").count() == 0


def test_license_wording(odd):
    spans = lambda text: [(f["label"], f["start"], f["end"]) for f in find_licenses(text.encode())[1]]
    assert spans("Given under the\nMIT-License; CC BY-NC 4.0") == [("mit", 1, 5), ("cc-by-nc", 5, 8)]
    assert spans("GNU General Public License, version 3") == [("gpl", 0, 6)]
    assert spans("GNU General Public License as published by the Free Software Foundation, either version 2 or") == [("gpl", 0, 14)]
    assert spans("GNU General Public License, any version") == []
    for name, label in {"Lesser": "lgpl", "Affero": "agpl"}.items():
        assert spans(f"GNU {name} General Public License, version 3") == [(label, 0, 7)]
    assert spans("Creative Commons Attribution-NonCommercial 4.0 International License") == [("cc-by-nc", 0, 8)]
    assert spans("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License") == []
    assert spans("under the MITlicense under the mitt license") == []
    for version in ("v. 2.0", "version 2.0"):
        assert spans(f"This file is subject to the terms of the Mozilla Public License, {version}.") == [("mpl-2", 3, 15)]
    assert {r.s.n_words for r in odd.select(licenses_column(F.col("text")).alias("s")).collect()} >= {0, 1, 100_000}


def test_urls_against_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.org", "/x", "block"), ("b.org", "/x", "allow"),
                                   ("C.com", None, "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://q.A.net/en/1?x": ("a.net/en/", "allow"), "http://a.net/EN/": ("net/", "block"), "http://a.net": (None, "allow"),
             "https://b.org/xyz/1": ("b.org/x", "block"), "https://bb.org/x": (None, "allow"), "ftp://c.com#/": ("c.com", "block"),
             "no address": (None, "allow"), None: (None, "allow"), "http://net/": ("net/", "block"), "://a.net/en": ("net/", "block")}
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate([*cases, *cases])], "page_id bigint, url string, path string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(cases)
    urls = [*cases, *cases]
    for row in found:
        assert (row.rule, row.verdict) == cases[urls[row.page_id]], urls[row.page_id]
    deep = spark.createDataFrame([(1, "http://" + "a." * 200 + "net/" + "b/" * 200)], "page_id bigint, url string")
    assert judge_urls(deep, rules).first().rule == "net/"
    assert judge_urls(pages.limit(0), rules).count() == 0 and judge_urls(pages, rules.limit(0)).where("rule is not null").count() == 0
