"""Exact byte-level BPE encoding and decoding by dynamic programming over prefixes.

BPE gives every prefix of a piece of text exactly one last token. An automaton over the vocabulary lists
the tokens that end at each position. Among them the last token is the one that BPE would leave
standing beside the last token of what precedes it; whether two tokens stay apart
follows from undoing their merges. Back-pointers from the end then yield the ids, without replaying any merge.

The vocabulary is a ``tokenizers`` JSON file of a byte-level BPE model.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from voxcell.llm.text_udf import text_udf

#: How byte-level BPE splits a text into pieces; no token spans two of them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose ids a Python worker remembers. More are forgotten at once, which costs time only.
REMEMBERED_WORDS = 300_000


def _byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file: printable ones for themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class _TouchesSpace(Exception):
    """A word next to more white space than one blank, so that pieces cannot be told word by word."""


class Words(dict):
    """Ids of words, each with the blank before it, as bytes of 32-bit integers; filled when asked."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _TouchesSpace
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        encode = self.vocabulary.encode_piece if word.isalpha() else self.vocabulary.encode_plain
        self[word] = ids = bytes(encode(" " + word))
        return ids


class Vocabulary:
    """The tokens of a vocabulary file, with what encoding and decoding need."""

    def __init__(self, model: str):
        content = json.loads(model)
        ids, letters = content["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, number in ids.items():
            self.bytes[number] = bytes(letters[c] for c in token) if token not in self.special else token.encode()
        for token, number in self.special.items():
            self.bytes[number] = token.encode()
        self.lengths = list(map(len, self.bytes))
        #: By token: its merge's place in the order of merges (-1 for single bytes), and the two tokens merged.
        self.rank, self.parts = [-1] * size, [(0, 0)] * size
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            token = ids[left + right]
            self.rank[token], self.parts[token] = rank, (ids[left], ids[right])
            self.merged[ids[left], ids[right]] = rank
        self.apart = functools.lru_cache(1 << 20)(self._stay_apart)
        self.tokens = ahocorasick.Automaton()
        whole = [False] * size  # tokens that BPE yields for their own text
        for token in sorted(ids.values(), key=self.rank.__getitem__):
            left, right = self.parts[token]
            whole[token] = self.rank[token] < 0 or (
                whole[left] and whole[right] and self._stay_apart(left, right, self.rank[token]))
            if whole[token] and token not in self.special.values():
                self.tokens.add_word(self.bytes[token].decode("latin-1"), (self.lengths[token] - 1, token))
        self.tokens.make_automaton()
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.words = Words(self)

    def _stay_apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge across their border comes ``before`` those that made the two tokens.

        The later of the two tokens is taken apart again and again. In between, its part at the border faces
        the other token until the undone merge happens. Of equal merges BPE does the leftmost first.
        """
        rank, merged = self.rank, self.merged
        while merged.get((left, right), before) >= before:
            if rank[left] > rank[right]:
                before, left = rank[left], self.parts[left][1]
            elif rank[right] >= 0:
                before, right = rank[right] + 1, self.parts[right][0]
            else:
                return True
        return False

    def encode_piece(self, piece: str) -> array:
        """The ids of one piece of text."""
        piece = piece.encode("utf-8", "replace").decode("latin-1")  # one character per byte
        apart, last = self.apart, [-1] * (len(piece) + 1)  # by prefix length: its last token
        for end, (before, token) in self.tokens.iter(piece):
            if last[end + 1] < 0 and (end == before or apart(last[end - before], token)):
                last[end + 1] = token
        ids, end = array("i"), len(piece)
        while end:
            ids.append(last[end])
            end -= self.lengths[last[end]]
        ids.reverse()
        return ids

    def encode_plain(self, text: str) -> bytes:
        """The ids of a text without special tokens as bytes of 32-bit integers."""
        return b"".join(self.encode_piece(piece).tobytes() for piece in PIECES.findall(text))

    def encode(self, text: str) -> bytes:
        """The ids of a text as bytes of 32-bit integers. Special tokens written in the text keep their ids."""
        found, at = [], 0
        for mark in self.marks.finditer(text):
            found += [self._encode_words(text[at:mark.start()]), np.int32(self.special[mark[0]]).tobytes()]
            at = mark.end()
        return b"".join([*found, self._encode_words(text[at:])])

    def _encode_words(self, text: str) -> bytes:
        first, *others = text.split(" ")
        if not first or first[-1].isspace():
            return self.encode_plain(text)
        try:
            return self.encode_plain(first) + b"".join(map(self.words.__getitem__, others))
        except _TouchesSpace:
            return self.encode_plain(text)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(2)
def vocabulary(model: str) -> Vocabulary:
    """A Python worker builds a vocabulary once and keeps it for later tasks."""
    return Vocabulary(model)


def read_model(path: str | None = None) -> str:
    """The content of a vocabulary file; by default ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_column(text: Column, model: str) -> Column:
    """The token ids of a text column as ``array<int>``; a null or empty text has none."""
    @text_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary(model)
        for texts in batches:
            ids = [known.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode(text)


def decode_column(ids: Column, model: str) -> Column:
    """The text of a column of token ids, special tokens included; null ids give an empty text."""
    @text_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary(model)
        for rows in batches:
            numbers = rows.flatten().to_numpy().tolist()  # much faster than row by row
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()]).tolist()
            yield pa.array([known.decode(numbers[start:end]) for start, end in itertools.pairwise(ends)], pa.string())

    return decode(ids)
