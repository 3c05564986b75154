"""Chat turns as training text: typed parts, marked turns and a loss mask.

A turn is written as ``<|im_start|>role``, a line break, its content and
``<|im_end|>``.  Content is a list of typed parts.  A visitor writes text parts as
they are and puts a placeholder for each image, audio clip or document; it
records the attachments in order and how many tokens they expand to.

Control strings inside texts are escaped: wherever ``<`` and ``|`` stand
together, or with backslashes only between them, one backslash is added.
Reading takes it away again, so every text comes back exactly.

Null roles and texts count as empty.  Turns of equal number are ordered by role and text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import ship_code

TRAINED_ROLE = "assistant"
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024

# Small enough that a batch of 10,000 pieces fits a task.
PIECE_CHARS = 8192

_END = "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: backslashes and line breaks are written as two characters."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class PartWriter:
    """Visits the parts of one turn in order and gathers text, attachments and their token count."""

    def __init__(self):
        self.content: list[tuple[bool, str]] = []  # whether it is a placeholder, and the string
        self.attachments: list[str | None] = []
        self.tokens = 0

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}")(part)

    def visit_text(self, part: dict) -> None:
        self.content.append((False, part.get("text") or ""))

    def visit_image(self, part: dict) -> None:
        patches = math.ceil((part.get("width") or 0) / PATCH_PIXELS) * math.ceil((part.get("height") or 0) / PATCH_PIXELS)
        self._attach("image", part, patches)

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil((part.get("seconds") or 0) * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part.get("pages") or 0) * TOKENS_PER_PAGE)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.content.append((True, f"<|{kind}|>"))
        self.attachments.append(part.get("uri"))
        self.tokens += max(tokens, 1)

    def escaped(self) -> str:
        """The content; neighbouring texts are escaped as one, placeholders stay as they are."""
        out, text = [], ""
        for placeholder, piece in self.content:
            if placeholder:
                out += [escape(text), piece]
                text = ""
            else:
                text += piece
        return "".join([*out, escape(text)])


def format_turn(role: str | None, parts: list[dict]) -> dict:
    """One turn as text, with the range of characters that count for the loss (empty unless trained on)."""
    writer = PartWriter()
    for part in parts:
        writer.visit(part)
    content = writer.escaped()
    head = f"<|im_start|>{escape_role(role or '')}\n"
    trained = len(content) if role == TRAINED_ROLE else 0
    return {
        "formatted": f"{head}{content}{_END}",
        "loss_start": len(head),
        "loss_end": len(head) + trained,
        "attachments": writer.attachments,
        "attachment_tokens": writer.tokens,
    }


def format_turns(turns: DataFrame, parts: str | None = None) -> DataFrame:
    """Each turn (conv_id, turn, role, text) as training text.

    ``parts`` names a column with an array of structs (type, and as needed
    text, uri, width, height, seconds, pages); without it a turn's text is its only part.
    """
    ship_code()
    content = F.col(parts) if parts else F.array(F.struct(F.lit("text").alias("type"), F.col("text").cast("string").alias("text")))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), content.alias("parts"))
    schema = "conv_id long, turn long, formatted string, loss_start int, loss_end int, attachments array<string>, attachment_tokens long"
    types = [pa.string(), pa.int32(), pa.int32(), pa.list_(pa.string()), pa.int64()]
    names = ["formatted", "loss_start", "loss_end", "attachments", "attachment_tokens"]

    def tasks(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                made = [format_turn(r, p or []) for r, p in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                added = [pa.array([m[name] for m in made], kind) for name, kind in zip(names, types)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *added], ["conv_id", "turn", *names])

    return rows.mapInArrow(tasks, schema)


class _Pieces:
    """Joins one conversation's turns and cuts the whole into pieces of :data:`PIECE_CHARS` characters."""

    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.held: list[str] = []
        self.size = 0
        self.trained: list[int] = []

    def add(self, formatted: str, start: int, end: int) -> Iterator[tuple]:
        """Append a turn, of which the characters from ``start`` to ``end`` count for the loss; yields full pieces."""
        at = 0
        while at < len(formatted):
            taken = formatted[at : at + PIECE_CHARS - self.size]
            first, last = max(start - at, 0), min(end - at, len(taken))
            if first < last:
                self.trained += [self.size + first, self.size + last]
            self.held.append(taken)
            self.size += len(taken)
            at += len(taken)
            if self.size == PIECE_CHARS:
                yield from self.rest()

    def rest(self) -> Iterator[tuple]:
        if self.size:
            yield self.conversation, "".join(self.held), self.trained
            self.held, self.size, self.trained = [], 0, []


def join_turns(turns: DataFrame, parts: str | None = None) -> DataFrame:
    """Whole conversations as training text, in numbered pieces (conv_id, piece, formatted, trained).

    A conversation is its pieces' texts one after the other.  They are cut anywhere, also within
    a turn or a mark.  ``trained`` lists start and end of each stretch of a piece that counts
    for the loss.  Turns are dealt out by range, so many tasks write a long conversation.
    """
    ship_code()
    order = [F.col("conv_id").cast("long"), F.col("turn").cast("long")]
    ties = [F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))]
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order, *ties)
    formatted = format_turns(ordered, parts).select("conv_id", "formatted", "loss_start", "loss_end")

    def out(rows):
        columns = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.list_(pa.int32())))], ["conv_id", "formatted", "trained"])

    def tasks(batches):
        pieces, done = None, []
        for batch in batches:
            for at in range(0, len(batch), 256):
                for conversation, text, start, end in zip(*(column.to_pylist() for column in batch.slice(at, 256).columns)):
                    if pieces is None or pieces.conversation != conversation:
                        done += pieces.rest() if pieces else []
                        pieces = _Pieces(conversation)
                    for piece in pieces.add(text, start, end):
                        done.append(piece)
                        if len(done) >= 1000:
                            yield out(done)
                            done = []
        if pieces:
            done += pieces.rest()
        if done:
            yield out(done)

    # Ranges are numbered in order, and so are the rows of each.
    found = formatted.mapInArrow(tasks, "conv_id long, formatted string, trained array<int>")
    return found.select("conv_id", F.monotonically_increasing_id().alias("piece"), "formatted", "trained")


class _Reader:
    """Finds one conversation's turns by their marks, piece by piece, keeping digests and counts only."""

    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        # Text of the turn that has not ended yet; the last string may hold the start of an end mark.
        self.open: list[str] = []
        self.trained: list[str] = []

    def add(self, piece: str, trained: list[int]) -> None:
        self.chars += len(piece)
        *ended, rest = ((self.open.pop() if self.open else "") + piece).split(_END)
        for text in ended:
            self._turn("".join([*self.open, text]))
            self.open = []
        cut = max(0, len(rest) - len(_END) + 1)
        self.open += [rest[:cut], rest[cut:]]
        # A stretch goes on in the next piece if it reaches the end of this one.
        reached = 0
        for start, end in zip(trained[::2], trained[1::2]):
            if start:
                self._trained()
            self.trained.append(piece[start:end])
            reached = end
        if reached < len(piece):
            self._trained()

    def _turn(self, text: str) -> None:
        role, content = _TURN.fullmatch(text).groups()
        self.turns.update(f"{unescape_role(role)}\n{unescape(content)}\n".encode())
        self.n_turns += 1

    def _trained(self) -> None:
        text = unescape("".join(self.trained))
        self.loss.update(text.encode())
        self.loss_chars += len(text)
        self.trained = []

    def row(self) -> tuple:
        if any(self.open):
            raise ValueError(f"conversation {self.conversation} ends within a turn")
        self._trained()
        return self.conversation, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(pieces: DataFrame) -> DataFrame:
    """Per conversation what its text (see :func:`join_turns`) says: counts and digests of turns and of text under the loss mask.

    Pieces stream by in order, so a task holds one turn of a conversation at a time.
    """
    ship_code()
    fields = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    ordered = pieces.select("conv_id", "piece", "formatted", "trained").repartition("conv_id").sortWithinPartitions("conv_id", "piece")

    def out(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], list(fields))

    def tasks(batches):
        reader, done = None, []
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                for conversation, text, trained in zip(*(part.column(k).to_pylist() for k in (0, 2, 3))):
                    if reader is None or reader.conversation != conversation:
                        done += [reader.row()] if reader else []
                        reader = _Reader(conversation)
                    reader.add(text, trained)
                if len(done) >= 1000:
                    yield out(done)
                    done = []
        if reader:
            yield out([*done, reader.row()])

    return ordered.mapInArrow(tasks, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
