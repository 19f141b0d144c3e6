"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A document's fingerprint has 64 bits; a bit is set if more than half of the
document's word shingles have it set in their hash. Near-duplicates differ in
few bits. Finding them takes three steps:

1. Fingerprints are reduced to distinct ones, each with its smallest document.
2. Two fingerprints that differ in at most ``d`` bits differ in at most ``d`` of
   their eight bytes, so they agree on the other ``8 - d``. Each fingerprint is
   sent to one group per choice of those bytes. The members of a group differ
   only in ``d`` bytes, so a group never holds more than ``256 ** d`` of them,
   however many documents are alike.
3. Within a group the sorted fingerprints form a binary trie. Pairs of trie
   nodes are walked down together; a pair is dropped as soon as the bits in
   which it differs exceed the budget.

The links are then joined into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxcell.llm.components import connected_components
from voxcell.llm.text_udf import text_udf
from voxcell.llm.worktables import write_table

HASH_SEED = 42
#: For each byte value its eight bits, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text as an unsigned integer; 0 if it has no word."""
    words = text.lower().split()  # on bytes both treat ASCII characters only
    if len(words) < shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8)
    per_byte = np.bincount(digests + np.tile(np.arange(0, 2048, 256), len(digests) // 8), minlength=2048)
    set_bits = (per_byte.reshape(8, 256) @ BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(2 * set_bits > len(digests) // 8).tobytes(), "big")


def fingerprint_column(text, shingle_words: int = 3):
    """The fingerprint of a text column as a bigint (the same 64 bits, read as signed)."""
    @text_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()],
                         np.uint64)
        return pa.array(found.view(np.int64))

    return of(text)


def trie_pairs(prints: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` of all pairs of one group that differ in at most ``max_bits`` bits.

    ``prints`` (unsigned, without repeats in a group) is sorted by group and value, so the
    fingerprints below a trie node are a range. The walk keeps pairs of ranges
    with the number of bits in which they differ so far.
    """
    edges = np.flatnonzero(np.diff(group)) + 1
    lo, hi = np.concatenate(([0], edges)), np.concatenate((edges, [len(group)]))
    lo, hi = lo[hi - lo > 1], hi[hi - lo > 1]
    a_lo, a_hi, b_lo, b_hi, spent = lo, hi, lo, hi, np.zeros(len(lo), np.int64)
    for bit in range(63, -1, -1):
        ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        a_mid, b_mid = a_hi - (ones[a_hi] - ones[a_lo]), b_hi - (ones[b_hi] - ones[b_lo])
        same = a_lo == b_lo  # a node paired with itself: one of its two mixed pairs is enough
        a_lo, a_hi, b_lo, b_hi, spent, mirrored = (np.concatenate(x) for x in (
            (a_lo, a_mid, a_lo, a_mid), (a_mid, a_hi, a_mid, a_hi), (b_lo, b_mid, b_mid, b_lo),
            (b_mid, b_hi, b_hi, b_mid), (spent, spent, spent + 1, spent + 1),
            (same & False, same & False, same & False, same)))
        alone = (a_lo == b_lo) & (a_hi - a_lo < 2)
        keep = (a_hi > a_lo) & (b_hi > b_lo) & (spent <= max_bits) & ~mirrored & ~alone
        a_lo, a_hi, b_lo, b_hi, spent = (x[keep] for x in (a_lo, a_hi, b_lo, b_hi, spent))
    return a_lo, b_lo


def _lowest_linked(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each position the smallest id that the pairs ``(i, j)`` lead to."""
    low = ids.copy()
    while True:
        best = np.minimum(low[i], low[j])
        if (low[i] == best).all() and (low[j] == best).all():
            return low
        np.minimum.at(low, i, best)
        np.minimum.at(low, j, best)


def _link_groups(max_bits: int):
    """A function over batches sorted by group that returns each linked id with its group's smallest linked id."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        prints = rows["print"].to_numpy().view(np.uint64)
        choice, kept, ids = rows["choice"].to_numpy(), rows["kept"].to_numpy(), rows["id"].to_numpy()
        new = np.concatenate(([False], (np.diff(choice) != 0) | (np.diff(kept) != 0)))
        group = np.cumsum(new)
        size = np.bincount(group)[group]
        prints, group, ids = prints[size > 1], group[size > 1], ids[size > 1]
        order = np.lexsort((prints, group))
        prints, group, ids = prints[order], group[order], ids[order]
        low = _lowest_linked(ids, *trie_pairs(prints, group, max_bits)) if len(ids) else ids
        return pa.RecordBatch.from_arrays([pa.array(ids[low < ids]), pa.array(low[low < ids])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last group of a batch may go on in the next
        for batch in batches:
            if not batch.num_rows:
                continue
            kept, choice = batch["kept"].to_numpy(), batch["choice"].to_numpy()
            starts = np.flatnonzero((kept != kept[-1]) | (choice != choice[-1]))
            cut = int(starts[-1]) + 1 if len(starts) else 0
            if cut:
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and (held[-1]["kept"][-1].as_py(), held[-1]["choice"][-1].as_py()) != (kept[0], choice[0]):
                yield links(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``(a, b)`` between ids whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has the columns ``print`` (bigint, distinct) and ``id`` (bigint, not null). The edges connect
    the same ids as all links would: each group contributes one edge per linked id, not one per pair.
    """
    dropped = list(combinations(range(8), max_bits))
    masks = [~sum(0xFF << (8 * byte) for byte in some) & 0xFFFFFFFFFFFFFFFF for some in dropped]
    choices = F.array(*(F.struct(F.lit(n).cast("tinyint").alias("choice"),
                                 F.col("print").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("kept"))
                        for n, mask in enumerate(masks)))
    return (prints.select("print", "id", F.inline(choices))
            .repartition("choice", "kept").sortWithinPartitions("choice", "kept")
            .mapInArrow(_link_groups(max_bits), "a bigint, b bigint"))


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                       max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits. A null or empty text
    has the fingerprint zero and is linked like any other. Rows with a null
    id belong to the component of their fingerprint but never name one; if nothing else
    has that fingerprint, their ``component_id`` is null. Repeated rows stay. Other columns are not returned.
    """
    return _with_components(docs, id_col, text_col, shingle_words, max_bits).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _with_components(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``id``, ``print``, ``component_id`` and a hash of the ``text`` for every row of ``docs``."""
    prints = write_table(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"),
                                     fingerprint_column(F.col(text_col), shingle_words).alias("print")), "prints").rows
    distinct = prints.groupBy("print").agg(F.min("id").alias("id"))
    linked = connected_components(link_fingerprints(distinct.where("id is not null"), max_bits))
    named = distinct.join(linked, distinct.id == linked.node, "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component the document with the smallest id.

    All columns stay. Rows that repeat an id are one document if their fingerprints are equal, else each stays that has its
    component's name. Rows with a null id cannot be told apart by id, so they all stay.
    """
    found = _with_components(docs, id_col, text_col, shingle_words, max_bits).where(F.col("id") == F.col("component_id"))
    first = found.groupBy("id", "print").agg(F.min("text").alias("text")).select(
        F.col("id").alias("_first_id"), F.col("text").alias("_first_text"))
    same = (F.col(id_col) == F.col("_first_id")) & (F.xxhash64(text_col) == F.col("_first_text"))
    kept = docs.join(first, same, "left_semi").dropDuplicates([id_col, text_col])
    return kept.select(*docs.columns).union(docs.where(F.col(id_col).isNull()))
