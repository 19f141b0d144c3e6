"""Importance resampling, filter interactions and chat formatting against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voxcell.llm import chat_format, filter_audit, importance_resampling
from voxcell.llm.chat_format import Turn, escape, read_tagged_turns, render_turns, tagged_turns, unescape
from voxcell.llm.queries import conversation_digests

DOCS = "doc_id bigint, text string, source string, score string, part string, hash string"


def documents(spark, rows):
    """Rows of (doc_id, text, source) with columns whose names operators use themselves."""
    return spark.createDataFrame([(*row, "own", "own", "own") for row in rows], DOCS)


# --- importance resampling ----------------------------------------------------------------------------------------

def plain_buckets(text: str | None) -> list[int]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_features_of_a_batch_are_those_of_its_texts():
    random.seed(1)
    texts = [None, "", "one", "One two", "É é", " a\0b ", "x" * 9000] + [
        "".join(random.choices(["a", "B", "é", "1", " ", "-", "日"], k=random.randrange(40))) for _ in range(300)]
    for batch in (texts, texts[:2], texts[2:3], []):
        owners, buckets, n_words = importance_resampling.feature_buckets(pa.array(batch, pa.string()))
        found = [[] for _ in batch]
        for owner, bucket in zip(owners.tolist(), buckets.tolist()):
            found[owner].append(bucket)
        assert list(map(sorted, found)) == [sorted(plain_buckets(t)) for t in batch]
        assert len(n_words) == len(batch)


def test_resampling_matches_plain_scores(spark):
    random.seed(3)
    words = [f"w{n}" for n in range(50)]
    rows = [(n, " ".join(random.choices(words, k=random.choice([5, 30, 60]))), "s") for n in range(200)]
    rows += [(n, "same text again " * 10, "s") for n in range(200, 300)] + [(300, None, None), (301, "", "s"), (None, "w1 " * 30, "s")]
    target = [" ".join(random.choices(words[:9], k=40)) for _ in range(5)] + [None]
    found = importance_resampling.resample(documents(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    have = Counter(b for _, text, _ in rows for b in plain_buckets(text))
    want = Counter(b for text in target for b in plain_buckets(text))
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (have.total() + 10000) / ((have[b] + 1) * (want.total() + 10000))))
    scores = {}
    for doc_id, text, _ in rows:
        share = (int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(map(gain, plain_buckets(text)))
        scores[doc_id] = (len(plain_buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log(share))))
    long = [i for i, text, _ in rows if len((text or "").split()) >= 20]
    drawn = sorted(long, key=lambda i: (-scores[i][2], -1 if i is None else i))[:len(long) * 20 // 100]
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == {
        i: (*scores[i], drawn.index(i) + 1 if i in drawn else None) for i in scores}


def test_resampling_of_empty_tables(spark):
    docs, none = documents(spark, [(1, "word " * 30, None)]), spark.createDataFrame([], "text string")
    assert importance_resampling.resample(docs.limit(0), none).count() == 0
    assert importance_resampling.resample(docs, none, percent=100).first()["rank"] == 1


# --- filter interactions ------------------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def mixed():
    """Texts that fail any combination of filters, one of them in a third of all rows."""
    random.seed(4)
    parts = ["Word", "word", "other", "more", "#tag", "a", "b", "THE", "\n", "\xa0"]
    texts = [None, ""] + [" ".join(random.choices(parts + [f"n{k}" for k in range(random.choice([0, 90]))], k=random.choice([10, 60])))
                          for _ in range(60)]
    rows = [(n, "shared line" if n % 3 == 0 else random.choice(texts), random.choice(["x", "y", None])) for n in range(300)]
    labels = [(n, n % 2, int(n % 5 == 0)) for n in range(0, 400, 2)] + [(None, 1, 1), (7, None, None)]
    return rows, labels


def test_every_order_of_filters_is_audited(spark, mixed):
    rows, labels = mixed
    table = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    names, combinations = filter_audit.failed_combinations(documents(spark, rows), table)
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_orders(names, combinations).collect()}
    marks, first, by_part = {i: (q, t) for i, q, t in labels}, {}, {}
    for n, text, _ in rows:
        first.setdefault(text or "", n)
    for n, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < n}
        by_part.setdefault(source or "", []).append(({k for k in fails if fails[k]}, *marks.get(n, (0, 0))))
    expected, shapley = {}, Counter()
    for part, docs in by_part.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                shapley[part, name] += len(gone)
                expected[part, order, step] = (len(left), len(gone), sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                                               sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone))
    assert found == {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in expected.items()}


def test_repeated_and_missing_ids_in_the_audit(spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int")
    docs = documents(spark, [(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, "b$", "x")])
    _, found = filter_audit.failed_combinations(docs, labels)
    assert sorted((r.failed, r.n, r.good) for r in found.collect()) == [(1, 2, 1), (9, 1, 0)]
    names, found = filter_audit.failed_combinations(docs.limit(0), labels)
    assert filter_audit.audit_orders(names, found).count() == 0


# --- conversations ------------------------------------------------------------------------------------------------

CONTROLS = st.lists(st.sampled_from(["<", "s>", "/s>", "</s>", "[", "[INST]", "[/INST]", "\\", "\n", "a", chat_format.PROBE]),
                    max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "</s>"]), CONTROLS), max_size=5))
def test_texts_survive_the_template(turns):
    turns = [Turn(*t) for t in turns]
    assert all(unescape(escape(t.text)) == t.text for t in turns)
    assert read_tagged_turns(tagged_turns(turns)) == turns
    pieces = list(render_turns(turns))
    assert "".join(p.added for p in pieces) == tagged_turns(turns)
    for turn, piece in zip(turns, pieces, strict=True):
        assert (piece.learn_from is None) == (turn.role != "assistant") and piece.taken_back == 0
        if turn.role == "assistant":
            assert unescape(piece.added[piece.learn_from:piece.learn_to]) == turn.text


def test_long_conversations_are_rendered_in_stretches():
    turns = [Turn("assistant" if n % 2 else "user", f"text {n}") for n in range(163)]
    most = 0

    def template(some):
        nonlocal most
        most = max(most, len(some))
        return tagged_turns(some)

    assert "".join(p.added for p in render_turns(turns, template)) == tagged_turns(turns) and most == len(turns)


def test_templates_may_look_back_to_the_first_turn():
    def answer_first(turns):  # the last answer stands at the top, and every turn names its place
        answers = [t.text for t in turns if t.role == "assistant"]
        return "".join([f"{answers[-1]}|" if answers else "", *(f"{n} {t.text};" for n, t in enumerate(turns))])

    turns = [Turn("assistant" if n == 1 else "user", f"text {n}") for n in range(100)]
    for template in (answer_first, tagged_turns):
        text = ""
        for piece in render_turns(turns, template, frozenset()):
            text = text[:len(text) - piece.taken_back] + piece.added
        assert text == template(turns)


def test_rewriting_templates_are_detected():
    def without_earlier_thoughts(turns):  # like templates that keep only the last answer's reasoning
        texts = [t.text if n == len(turns) - 1 else re.sub("<think>.*?</think>", "", t.text) for n, t in enumerate(turns)]
        return "".join(f"{t.role}: {text}\n" for t, text in zip(turns, texts))

    turns = [Turn("user", "1+1"), Turn("assistant", "<think>one more</think>2"), Turn("user", "sure?")]
    pieces = list(render_turns(turns, without_earlier_thoughts))
    assert [p.taken_back for p in pieces] == [0, 0, len("<think>one more</think>2\n")]
    text = ""
    for p in pieces:
        text = text[:len(text) - p.taken_back] + p.added
    assert text == without_earlier_thoughts(turns)
    with pytest.raises(ValueError, match="one passage"):
        list(render_turns(turns, lambda some: "".join(t.text[::-1] + t.text for t in some)))


def test_digests_of_odd_conversations(spark):
    rows = [(1, 1, "assistant", "b<s>"), (1, 0, "user", "a"), (1, 1, "assistant", "b<s>"), (2, 0, None, None), (None, None, "assistant", "x"),
            (3, 0, "assistant", "long " * 100_000), *((4, n, "user", "hi") for n in range(500))]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn bigint, role string, text string, place int")
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {k: (r.n_turns, r.loss_chars) for k, r in found.items()} == {1: (3, 8), 2: (1, 0), None: (1, 1), 3: (1, 500_000), 4: (500, 0)}
    assert found[1].turns_sha256 == digest("user\na\nassistant\nb<s>\nassistant\nb<s>\n") and found[1].loss_sha256 == digest("b<s>b<s>")
    assert found[2].turns_sha256 == digest("\n\n") and found[4].turns_sha256 == digest("user\nhi\n" * 500)
    assert conversation_digests(turns.limit(0)).count() == 0
    assert chat_format.format_conversations(turns).where(F.col("taken_back") > 0).count() == 0
