"""Chat formatting with any template, and where each turn stands in the output.

A template is a function from a list of (role, text) turns to one string; nothing else is
known about it. It renders ever longer beginnings of a conversation, and what each turn
adds to the output before it is that turn's piece. A template that also changes earlier
output, as some do to drop old reasoning, is told by what it takes back. A template may
declare how many turns back its output can change; older turns are then left out of both
renderings that are compared, so a long conversation needs no more memory than a short one.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
#: Stands for a turn's text when its place is looked for: a private-use character.
PLACEHOLDER = "\ue000"
CONTROL = re.compile(r"(\\*)(</?turn)")
MARKED = re.compile(r"<turn ([^\n>]*)>\n(.*)\n</turn>\n", re.DOTALL)
PIECES = "conv_id {}, piece string, taken_back int, loss_start int, loss_end int"
DIGEST = "conv_id {}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, rewrites_history boolean"


def escape(text: str) -> str:
    """Control strings get a backslash, and backslashes right before them are doubled."""
    return CONTROL.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\" * (len(m[1]) // 2) + m[2], text)


def looks_back(turns: int) -> Callable[[Callable[[list[Turn]], str]], Callable[[list[Turn]], str]]:
    """Declares that a new turn changes the output of at most this many turns before it, and
    that the output of any later part of a conversation ends the output of the whole."""

    def declare(template: Callable[[list[Turn]], str]) -> Callable[[list[Turn]], str]:
        template.looks_back = turns
        return template

    return declare


@looks_back(1)
def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: each turn between marks that no text can imitate."""
    return "".join(f"<turn {quote(role)}>\n{escape(text)}\n</turn>\n" for role, text in turns)


def read_piece(piece: str) -> Turn:
    """The role and text in one turn's piece of ``marked_turns``."""
    role, text = MARKED.fullmatch(piece).groups()
    return unquote(role), unescape(text)


class Renderer:
    """Renders one conversation turn by turn: (piece, characters taken back, start and end of its text)."""

    def __init__(self, template: Callable[[list[Turn]], str]):
        self.template, self.turns, self.before = template, [], template([])
        self.back = getattr(template, "looks_back", None)

    def add(self, turn: Turn) -> tuple[str, int, int | None, int | None]:
        self.turns.append(turn)
        out = self.template(self.turns)
        same = len(self.before) if out.startswith(self.before) else len(os.path.commonprefix([out, self.before]))
        piece, taken_back = out[same:], len(self.before) - same
        place = self.template([*self.turns[:-1], (turn[0], PLACEHOLDER)])[same:]
        start = place.rfind(PLACEHOLDER)
        end = len(piece) - (len(place) - start - 1)
        self.before = out
        if self.back is not None and len(self.turns) > self.back:
            self.turns = self.turns[len(self.turns) - self.back :]
            self.before = self.template(self.turns)
        return (piece, taken_back, start, end) if start >= 0 and not taken_back else (piece, taken_back, None, None)


def format_turns(conversations: DataFrame, template: Callable[[list[Turn]], str] = marked_turns, trained: str = "assistant") -> DataFrame:
    """One row for each turn, in order: (conv_id, piece, taken_back, loss_start, loss_end).

    A conversation's formatted text is its pieces one after the other, each after
    removing ``taken_back`` characters from the end. The loss span is the text of a turn
    whose role is ``trained``, within its piece; it is NULL for other roles and where the
    template rewrites history. Turns are sorted by turn, role and text, so ties and repeated
    rows have a fixed order, and a NULL turn comes first. NULL texts and roles are empty;
    rows without a ``conv_id`` form one conversation.

    Rows stream through the tasks. With a template that declares how far it ``looks_back``,
    a very long conversation needs no more memory than a short one. Any other template may
    change any earlier turn, so it renders the whole conversation again for every turn. A partition
    holds whole conversations, sorted.
    """
    rows = (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, renderer = None, None
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if renderer is None or conv != here:
                    here, renderer = conv, Renderer(template)
                piece, back, start, end = renderer.add((role, text))
                out.append((piece, back, *((start, end) if role == trained else (None, None))))
            piece, back, start, end = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(piece, pa.string()), *(pa.array(x, pa.int32()) for x in (back, start, end))],
                ["conv_id", "piece", "taken_back", "loss_start", "loss_end"],
            )

    return rows.mapInArrow(render, PIECES.format(rows.schema["conv_id"].dataType.simpleString()))


class Digest:
    """Running counts and hashes of one formatted conversation, read back from its pieces."""

    def __init__(self, conv):
        self.conv, self.turns, self.loss, self.size, self.rewritten = conv, 0, 0, 0, False
        self.of_turns, self.of_loss = hashlib.sha256(), hashlib.sha256()

    def add(self, piece: str, taken_back: int, start: int | None, end: int | None) -> None:
        role, text = read_piece(piece)
        self.of_turns.update(f"{role}\n{text}\n".encode())
        self.turns += 1
        self.size += len(piece) - taken_back
        self.rewritten |= taken_back > 0
        if start is not None:
            learnt = unescape(piece[start:end])
            self.loss += len(learnt)
            self.of_loss.update(learnt.encode())

    def row(self) -> tuple:
        return self.conv, self.turns, self.of_turns.hexdigest(), self.loss, self.of_loss.hexdigest(), self.size, self.rewritten


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations hold, one row each: turns, text under the loss mask and size.

    Everything is read back from the output of ``format_turns``, whose order within
    partitions the digests follow without another shuffle. No conversations give no rows.
    """
    pieces = format_turns(conversations)
    kind = pieces.schema["conv_id"].dataType
    fields = DIGEST.format(kind.simpleString())
    names = [f.split()[0] for f in fields.split(", ")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv, *piece in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or conv != now.conv:
                    done += [now.row()] if now else []
                    now = Digest(conv)
                now.add(*piece)
            if done:
                yield as_batch(done, batch.schema.field("conv_id").type)
            last = batch.schema.field("conv_id").type
        if now:
            yield as_batch([now.row()], last)

    def as_batch(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
        types = [conv_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return pieces.mapInArrow(digest, fields)
