"""Finds the cheapest edits that make a conversation's turns alternate.

A good conversation is empty, or starts with one optional turn of a system
role and goes on with pairs of a user's and an assistant's turn.  Going through
a conversation's turns in order, each one is kept (``K``), given another role
(``R``) or deleted (``D``), and empty turns may be inserted anywhere
(``I``).  Blank turns and repeated ones must be deleted; a turn that breaks off
costs extra unless it is.

Only the last role matters for what may follow, so a dynamic program keeps the
best edits for each of four endings.  Edits are nodes linked to the edit before,
so endings share the edits they have in common.  Each node has a rolling hash
of all edits up to it, and its ancestors at distances of powers of two.  Among
equally cheap edits the first in ASCII order wins: binary lifting over equal
hashes finds where two of them part.  Equal hashes are then checked letter
by letter, so a collision never decides.

Turns stream by in order.  Per turn a few small nodes and one digest stay in memory,
never its text; a conversation is read by one task, since its result is a
digest over all its turns in order.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import ship_code

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
# Keeping a turn that breaks off, with its role or another one.
TRUNCATED_COST = 3
GAPS = " \t\n\v\f\r"
ENDS = (".", "!", "?")
FOLLOWS = {"su", "ua", "au"}
# What a conversation can end with: nothing, a system turn, a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# Endings after which each role may come.
BEFORE = {USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Edit(NamedTuple):
    """An edit, linked to the ones before it."""

    letter: str
    depth: int  # edits up to this one
    hash: int  # of the letters of all edits up to this one
    ancestors: tuple  # the edits 1, 2, 4... before, up to the largest power of two that divides depth

    def then(self, letter: str) -> Edit:
        depth = self.depth + 1
        ancestors, node = [self], self
        while depth % (1 << len(ancestors)) == 0:
            # 2**k before is 2**(k-1) before the edit that lies 2**(k-1) before.
            node = node.ancestors[len(ancestors) - 1]
            ancestors.append(node)
        return Edit(letter, depth, (self.hash * _BASE + ord(letter)) % _PRIME, tuple(ancestors))

    def up_to(self, depth: int) -> Edit:
        """The edit number ``depth`` on the way here."""
        node = self
        while node.depth > depth:
            distance = node.depth - depth
            step = min(len(node.ancestors), distance.bit_length()) - 1
            node = node.ancestors[step]
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.depth:
            found.append(node.letter)
            node = node.ancestors[0]
        return "".join(reversed(found))


START = Edit("", 0, 0, ())


def same_letters(a: Edit, b: Edit) -> bool:
    """Whether the edits up to ``a`` and ``b``, equal in number, are the same ones; checks letters up to a shared edit."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.ancestors[0], b.ancestors[0]
    return True


def parting(a: Edit, b: Edit) -> tuple[Edit, Edit]:
    """The first edits in which two different sequences of equal length differ."""
    x, y = a, b
    step = len(x.ancestors) - 1
    while x.ancestors[step].hash != y.ancestors[step].hash:
        x, y = x.ancestors[step], y.ancestors[step]
        step = len(x.ancestors) - 1
    for shorter in range(step - 1, -1, -1):
        if x.ancestors[shorter].hash != y.ancestors[shorter].hash:
            x, y = x.ancestors[shorter], y.ancestors[shorter]
    if same_letters(x.ancestors[0], y.ancestors[0]):
        return x, y
    # Different edits had equal hashes: look at every letter.
    while a is not b:
        if a.letter != b.letter:
            x, y = a, b
        a, b = a.ancestors[0], b.ancestors[0]
    return x, y


def before(a: Edit, b: Edit) -> bool:
    """Whether the edits up to ``a`` come before those up to ``b`` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.up_to(depth), b.up_to(depth)
    if x.hash == y.hash and same_letters(x, y):
        return a.depth < b.depth
    x, y = parting(x, y)
    return x.letter < y.letter


class Ending(NamedTuple):
    """The best edits for one ending, what they cost, and the digest of the turns that they give."""

    cost: int
    edit: Edit
    digest: object

    def then(self, letter: str, extra: int = 0) -> Ending:
        return Ending(self.cost + COSTS[letter] + extra, self.edit.then(letter), self.digest)

    def beats(self, other: Ending | None) -> bool:
        return other is None or self.cost < other.cost or self.cost == other.cost and before(self.edit, other.edit)


class Repair:
    """Takes a conversation's turns in order and finds its faults and its cheapest repair."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.first = self.last = self.initial = None
        self.seen: set[bytes] = set()
        self.endings = self._inserted({NOTHING: Ending(0, START, hashlib.sha256())})

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first = turn if self.first is None else self.first
            self.last = turn
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in FOLLOWS
        self.initial = initial

        fault = self._fault(role, text)
        if fault:
            self.faults[fault] += 1
        found = {ending: best.then(DELETE) for ending, best in self.endings.items()}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault else 0
            self._keep(found, initial, role, text, extra)
        self.endings = self._inserted(found)

    def _fault(self, role: str, text: str) -> str | None:
        """The first fault of a turn."""
        mark = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        repeated = mark in self.seen
        self.seen.add(mark)
        end = text.rstrip(GAPS)
        if not end:
            return "blank"
        if repeated:
            return "duplicate"
        return None if end.endswith(ENDS) else "truncated"

    def _keep(self, found: dict, initial: str, role: str, text: str, extra: int) -> None:
        """Add the endings that come from keeping the turn, with its own role or another."""
        ways = [(SYSTEM, NOTHING, KEEP)] if initial == "s" else []
        for ending, earlier in BEFORE.items():
            ways += [(ending, e, KEEP if initial == ROLES[ending][0] else REROLE) for e in earlier]
        chosen = {}
        for ending, earlier, letter in ways:
            if earlier in self.endings:
                new = self.endings[earlier].then(letter, extra)
                if new.beats(found.get(ending)):
                    found[ending] = new
                    chosen[ending] = (earlier, letter)
        for ending, (earlier, letter) in chosen.items():
            found[ending] = _written(found[ending], earlier, role if letter == KEEP else ROLES[ending], text)

    @staticmethod
    def _inserted(endings: dict) -> dict:
        """Endings after inserting turns where that is cheaper."""
        for ending, earlier in BEFORE.items():
            for e in earlier:
                if e in endings:
                    new = endings[e].then(INSERT)
                    if new.beats(endings.get(ending)):
                        endings[ending] = _written(new, e, ROLES[ending], "")
        return endings

    def row(self) -> tuple:
        best = self.endings[NOTHING]
        if ASSISTANT in self.endings and self.endings[ASSISTANT].beats(best):
            best = self.endings[ASSISTANT]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return self.conversation, gaps, *self.faults.values(), self.illegal, best.cost, best.edit.letters(), best.digest.hexdigest()


def _written(ending: Ending, earlier: int, role: str, text: str) -> Ending:
    """``ending`` with one more turn in its digest; turns are joined by line breaks."""
    digest = ending.digest.copy()
    digest.update(f"{'' if earlier == NOTHING else chr(10)}{role}:".encode())
    digest.update(text.encode())
    return ending._replace(digest=digest)


def _in_order(turns: DataFrame, key: str) -> DataFrame:
    """key, turn, role and text of each turn; null roles and texts are empty."""
    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    return turns.select(F.col(key).cast("long").alias("key"), F.col("turn").cast("long").alias("turn"), *text)


def audit(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (``key``, turn, role, text).

    Turns are taken in the order of turn, null first, then role and text.
    Returns ``key``, gaps (turn numbers missing in between), blank, duplicate, truncated
    (turns by their first fault), illegal (neighbours whose roles may not follow each
    other), cost, audit (the edits' letters) and repaired_sha256 (of the repaired
    turns as role:text, joined by line breaks).
    """
    ship_code()
    fields = {name: pa.int64() for name in (key, "gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": pa.string(), "repaired_sha256": pa.string()}

    def out(repairs):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*(r.row() for r in repairs)), fields.values())], list(fields))

    def tasks(batches):
        current, done = None, []
        for batch in batches:
            for at in range(0, len(batch), 256):
                for conversation, turn, role, text in zip(*(column.to_pylist() for column in batch.slice(at, 256).columns)):
                    if current is None or current.conversation != conversation:
                        if current is not None:
                            done.append(current)
                        if len(done) == 100:
                            yield out(done)
                            done = []
                        current = Repair(conversation)
                    current.add(turn, role, text)
        if current is not None:
            yield out([*done, current])

    ordered = _in_order(turns, key).repartition("key").sortWithinPartitions("key", "turn", "role", "text")
    return ordered.mapInArrow(tasks, ", ".join(f"`{name}` {'long' if kind == pa.int64() else 'string'}" for name, kind in fields.items()))


def repaired(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The repaired conversations: ``key``, place (from 0), role and text of each turn."""
    numbered = _in_order(turns, key).withColumn("source", F.row_number().over(Window.partitionBy("key").orderBy("turn", "role", "text")))
    edits = audit(turns, key).select(F.col(key).alias("key"), F.posexplode(F.split("audit", "(?!^)")).alias("at", "edit")).where("edit != ''")
    so_far = Window.partitionBy("key").orderBy("at")
    edits = edits.withColumn("source", F.sum(F.when(F.col("edit") != INSERT, 1).otherwise(0)).over(so_far)).where(F.col("edit") != DELETE)
    edits = edits.withColumn("place", F.row_number().over(so_far) - 1)
    own = numbered.select("key", "source", F.col("role").alias("_role"), F.col("text").alias("_text"))
    joined = edits.join(own, ["key", "source"], "left")
    kept = F.when(F.col("edit") == KEEP, F.col("_role"))
    system = F.first(F.coalesce(kept, F.lit(""))).over(so_far).startswith("s").cast("int")
    role = F.coalesce(kept, F.when((F.col("place") - system) % 2 == 0, ROLES[USER]).otherwise(ROLES[ASSISTANT]))
    text = F.when(F.col("edit") == INSERT, "").otherwise(F.col("_text"))
    return joined.select(F.col("key").alias(key), "place", role.alias("role"), text.alias("text"))
