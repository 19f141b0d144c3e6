"""Conversations as training text: which characters each turn adds, and which of them a model learns from.

A template is any function from a list of turns to a text. It is only ever called, never looked into. Rendering a
conversation up to each of its turns and comparing consecutive results shows what a turn adds, and whether the
template changed what it had written for earlier turns.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from voxcell.llm.text_udf import limit_batches


class Turn(NamedTuple):
    role: str
    text: str


class Piece(NamedTuple):
    """What one turn does to the text so far: take ``taken_back`` characters from its end, then append ``added``.

    ``learn_from`` and ``learn_to`` bound the turn's own text in ``added``; both are null if the turn is not learned.
    """
    role: str
    taken_back: int
    added: str
    learn_from: int | None
    learn_to: int | None


Template = Callable[[list[Turn]], str]

#: Strings that steer a model of this family. Inside texts they get a backslash behind their first character.
CONTROL = re.compile(r"<(?=\\*/?s>)|\[(?=\\*/?INST\])")
ESCAPED = re.compile(r"(<)\\(?=\\*/?s>)|(\[)\\(?=\\*/?INST\])")
TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)

#: Stands in for a turn's text to find where a template puts it; from the range that Unicode leaves to private use.
PROBE = "\uf8ff"


def escape(text: str) -> str:
    """The text with its control strings, escaped ones included, escaped once more."""
    return CONTROL.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    """Undoes :func:`escape`."""
    return ESCAPED.sub(lambda found: found[1] or found[2], text)


def turn_by_turn(template: Template) -> Template:
    """Mark a template that writes every turn the same whatever stands around it, so that a conversation is its turns' texts in a row."""
    template.turn_by_turn = True
    return template


@turn_by_turn
def tagged_turns(turns: list[Turn]) -> str:
    """The default template: each turn's role and text between control strings, which are escaped inside both."""
    return "".join(f"<s>[INST]{escape(role)}[/INST]{escape(text)}</s>" for role, text in turns)


def read_tagged_turns(text: str) -> list[Turn]:
    """The turns of a text written by :func:`tagged_turns`."""
    return [Turn(unescape(role), unescape(body)) for role, body in TURN.findall(text)]


def _text_place(template: Template, turns: list[Turn], whole: str, start: int) -> tuple[int, int]:
    """Where the last turn's text lies in ``whole``, the rendered ``turns``, counted from ``start``."""
    probed = template([*turns[:-1], turns[-1]._replace(text=PROBE)])
    head = probed.find(PROBE, start)
    tail = probed[head + 1:]
    if head < 0 or not (whole.startswith(probed[:head]) and whole[head:].endswith(tail)):
        raise ValueError(f"the template does not show the text of a {turns[-1].role!r} turn as one passage")
    return head - start, len(whole) - len(tail) - start


def render_turns(turns: Iterable[Turn], template: Template = tagged_turns, learned: frozenset[str] = frozenset({"assistant"})) -> Iterator[Piece]:
    """One piece for each turn of a conversation. Applied in order, the pieces give the rendered conversation.

    A template may write a turn according to any earlier one, and change what it wrote before; such pieces have ``taken_back``
    above zero. Spans to learn that lie in what is taken back no longer hold. A template therefore gets the whole conversation
    up to each turn, which costs the square of its length. Only one marked by :func:`turn_by_turn` gets each turn alone.
    """
    alone = getattr(template, "turn_by_turn", False)
    so_far, before = [], ""
    for turn in turns:
        so_far = [turn] if alone else [*so_far, turn]
        now = template(so_far)
        kept = len(before) if now.startswith(before) else len(os.path.commonprefix([before, now]))
        span = _text_place(template, so_far, now, kept) if turn.role in learned else (None, None)
        yield Piece(turn.role, len(before) - kept, now[kept:], *span)
        before = "" if alone else now


def format_conversations(turns: DataFrame, template: Template = tagged_turns,
                         learned: frozenset[str] = frozenset({"assistant"})) -> DataFrame:
    """Every turn of every conversation as a :class:`Piece`, with its ``conv_id`` and its ``place`` from 0 on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by ``turn``, those without one
    first; equal ones by role and text, so repeated rows stay and give the same result each time. A null role or text counts
    as empty, and rows without a ``conv_id`` form one conversation.

    All pieces of a conversation stand together and in order. Tasks read turns as a stream. With a template that goes turn by
    turn they hold one turn at a time, however long a conversation is; any other template needs the conversation in memory.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        pieces = ((conv_id, place, *piece) for conv_id, group in itertools.groupby(rows, lambda row: row[0])
                  for place, piece in enumerate(render_turns((Turn(role or "", text or "") for _, role, text in group), template, learned)))
        for some in in_batches(pieces, lambda piece: len(piece[4])):
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*some), kinds)], names)

    names = ["conv_id", "place", *Piece._fields]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    limit_batches()
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(render, "conv_id bigint, place bigint, role string, taken_back bigint, "
                                                                  "added string, learn_from bigint, learn_to bigint"))


def in_batches(rows: Iterable[tuple], size: Callable[[tuple], int], limit: int = 1 << 20) -> Iterator[list[tuple]]:
    """Deal rows into lists of a bounded number of characters and rows."""
    some, length = [], 0
    for row in rows:
        some.append(row)
        length += size(row) + 100
        if length >= limit:
            yield some
            some, length = [], 0
    if some:
        yield some
