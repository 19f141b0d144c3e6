"""SimHash groups, connected components and embedding links against brute force. All rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from voxcell.llm.components import connected_components
from voxcell.llm.embedding_dedup import link_embeddings
from voxcell.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, simhash_components

DOCS = "doc_id bigint, text string, fingerprint string"


def lowest_reachable(ids, linked):
    """Component names by plain search over all pairs."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_fingerprint_counts_bits_of_shingle_hashes():
    text = "Über THE the  cat\tsat on the the cat"
    words = ["Über", "the", "the", "cat", "sat", "on", "the", "the", "cat"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode(), 3) == expected
    assert fingerprint(b"One two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(b" \n", 3) == 0


def test_trie_join_finds_every_link(spark):
    random.seed(3)
    prints = {0, 2**64 - 1, 2**63}
    while len(prints) < 150:
        base = random.choice([random.choice(sorted(prints)), random.getrandbits(64)])
        prints.add(base ^ 1 << random.randrange(64) ^ 1 << random.randrange(64))
    prints = sorted(prints)
    rows = [(p - (p >> 63 << 64), i) for i, p in enumerate(prints)]
    edges = link_fingerprints(spark.createDataFrame(rows, "print bigint, id bigint"), 2)
    found = {r.node: r.component for r in connected_components(edges).collect()}
    expected = lowest_reachable(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: found.get(i, i) for i in expected} == expected
    assert len(set(expected.values())) > 5


def test_components_of_a_chain_a_star_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (101, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_simhash_handles_odd_rows(spark):
    long = "word " * 200_000
    rows = [(3, "a b c d", "x"), (1, "A b  c D", "y"), (1, "A b  c D", "y"), (5, None, None), (4, "", "z"), (None, "a b c d", "n"),
            (9, long, "l"), (8, long + "word", "l"), (None, "alone", "n")]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted(simhash_components(docs).select("doc_id", "component_id").collect(), key=str)
    assert sorted(map(tuple, found), key=str) == sorted(
        [(3, 1), (1, 1), (1, 1), (5, 4), (4, 4), (None, 1), (9, 8), (8, 8), (None, None)], key=str)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 4, 8, None, None], key=str)
    assert simhash_components(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [1, 30])
def test_embedding_links_match_brute_force(spark, copies):
    random_numbers = np.random.default_rng(copies)
    base = random_numbers.standard_normal((60, 8))
    near = base[:20] + random_numbers.standard_normal((20, 8)) * 0.15
    cluster = base[:1] + random_numbers.standard_normal((40, 8)) * 0.02  # longer than any neighbour list
    vectors = np.concatenate([base, near, cluster, np.repeat(base[5:6], copies, axis=0)]).astype(np.float32)
    labels = [int(i % 7 == 0) for i in range(len(vectors))]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    found = {r.vec_id: r for r in link_embeddings(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)[None, :]) & ~np.eye(len(unit), dtype=bool)
    assert [found[i].n_links for i in range(len(unit))] == linked.sum(axis=1).tolist()
    expected = lowest_reachable(range(len(unit)), lambda a, b: linked[a, b])
    assert {i: r.component_id for i, r in found.items()} == expected


def test_two_tight_families_that_link_are_one_component(spark):
    random_numbers = np.random.default_rng(1)
    centres = np.eye(16)[0], 0.95 * np.eye(16)[0] + (1 - 0.95**2) ** 0.5 * np.eye(16)[1]
    vectors = np.concatenate([c + random_numbers.standard_normal((20, 16)) * 1e-3 for c in centres])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = link_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(39, 0)}


def test_lone_pairs_are_found_among_many_vectors(spark):
    random_numbers = np.random.default_rng(2)
    one, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in random_numbers.standard_normal((2, 3000, 64)))
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other = 0.935 * one + (1 - 0.935**2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([one, other]))]
    found = link_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), size=2)
    assert found.where("vec_id >= 3000 and component_id = vec_id - 3000 and n_links = 1").count() >= 2850


def test_vectors_that_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [0.0, 0.0], 1), (4, None, 1), (5, [1.0, None], 1),
            (6, [float("nan"), 1.0], 1), (7, [1.0, 0.0], None), (8, [1.0, 0.0], 2), (9, [1.0], 1), (10, [], 1),
            (11, [float("inf"), 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumn("n_links", F.lit("x"))
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in link_embeddings(vectors).collect())
    assert found == [(1, 2, 1), (1, 2, 1), (2, 2, 1), *((i, 0, i) for i in range(3, 12))]
    assert link_embeddings(vectors.limit(0)).count() == 0


def test_unrelated_texts_with_one_id_both_stay(spark):
    rows = [(1, "one text about rivers and roads", "a"), (1, "another text that shares no word", "b"), (1, "one text about rivers and roads", "c"),
            (2, "one text about rivers and roads", "d")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted({row[:2] for row in rows if row[0] == 1})
