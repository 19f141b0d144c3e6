"""Finding license wording in texts with templates compiled to token automata.

A template is a wording with optional and replaceable regions. It is compiled once to a small
automaton over words, which accepts a passage if the mandatory words all stand there in order. A text is searched with an
automaton only if it holds the longest run of mandatory words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column

from voxcell.llm.license_templates import NOTICES, STATEMENTS
from voxcell.llm.text_udf import text_udf

#: Turns every ASCII byte but letters and digits into a blank; bytes of other characters belong to words.
TO_BLANKS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
MARKUP = re.compile(r"<<(optional|end|any (\d+)-(\d+))>>")


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of lower-cased ASCII letters, digits and characters beyond ASCII."""
    return text.lower().translate(TO_BLANKS).split()


@dataclass
class TokenAutomaton:
    """States are numbers; ``None`` as a word matches any. ``skips`` lead on without a word. The last state accepts."""

    label: str
    is_statement: bool
    words: list[tuple[bytes | None, int]] = field(default_factory=list)
    skips: dict[int, int] = field(default_factory=dict)
    anchor: bytes = b""

    @classmethod
    def compile(cls, label: str, template: str, is_statement: bool) -> TokenAutomaton:
        made, opened, run, runs, at = cls(label, is_statement), [], [], [], 0

        def read(text: str) -> None:
            for word in words_of(text.encode()):
                made.words.append((word, len(made.words) + 1))
                if not opened:
                    run.append(word)

        for mark in MARKUP.finditer(template):
            read(template[at:mark.start()])
            at = mark.end()
            runs.append(run[:])
            run.clear()
            if mark[1] == "optional":
                opened.append(len(made.words))
            elif mark[1] == "end":
                made.skips[opened.pop()] = len(made.words)
            else:
                for n in range(int(mark[3])):
                    if n >= int(mark[2]):
                        made.skips[len(made.words)] = len(made.words) + 1
                    made.words.append((None, len(made.words) + 1))
        read(template[at:])
        made.anchor = b" " + b" ".join(max([*runs, run], key=lambda r: len(b" ".join(r)))) + b" "
        return made

    def _reach(self, state: int, states: set[int]) -> None:
        states.add(state)
        if state in self.skips:
            self._reach(self.skips[state], states)

    def match(self, words: list[bytes], start: int) -> int:
        """The end of the longest accepted passage from ``start``, or -1."""
        states: set[int] = set()
        self._reach(0, states)
        end, at = -1, start
        while states:
            if len(self.words) in states:
                end = at
            if at == len(words):
                break
            word, now = words[at], states
            states, at = set(), at + 1
            for state in now:
                if state < len(self.words) and self.words[state][0] in (None, word):
                    self._reach(self.words[state][1], states)
        return end

    def search(self, words: list[bytes], joined: bytes) -> list[tuple[int, int]]:
        """All passages ``(start, end)``, by word; ``joined`` has the words with a blank around each."""
        if self.anchor not in joined:
            return []
        first: set[int] = set()
        self._reach(0, first)
        heads = {self.words[state][0] for state in first if state < len(self.words)}
        found = ((n, self.match(words, n)) for n, word in enumerate(words) if None in heads or word in heads)
        return [(start, end) for start, end in found if end > start]


AUTOMATA = [TokenAutomaton.compile(label, template, wordings is STATEMENTS)
            for wordings in (STATEMENTS, NOTICES) for label, templates in wordings.items() for template in templates]

FOUND = pa.list_(pa.struct([("label", pa.string()), ("statement", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())]))


def find_licenses(text: bytes) -> tuple[int, list[dict]]:
    """The number of words in a text, and its license passages by start."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    found = [{"label": a.label, "statement": a.is_statement, "start": start, "end": end}
             for a in AUTOMATA for start, end in a.search(words, joined)]
    return len(words), sorted(found, key=lambda f: (f["start"], f["end"], f["label"]))


def licenses_column(text: Column) -> Column:
    """``struct<n_words, found>``: the words of a text and the passages that name a license.

    A passage has its ``label``, its first word ``start`` (from 0), the word after it ``end``, and whether it is a short
    ``statement``. A null or empty text has no word and no passage.
    """
    @text_udf("n_words bigint, found array<struct<label: string, statement: boolean, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = [find_licenses(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in rows], pa.int64()),
                                           pa.array([found for _, found in rows], FOUND)], ["n_words", "found"])

    return scan(text)
