"""Finds what is wrong with the turns of conversations and repairs them with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. One pass over the sorted turns keeps, for each
kind of turn that could stand last, the cheapest edits that lead there. Edit
lists share their beginnings: an edit is a node that points to the one before
it, and to those 2, 4, 8... before. Of two lists with the same cost the first in
ASCII order is kept. The place where they part is searched with these pointers
and a hash of each list, and the parts taken for equal are compared once more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.llm.common import arrow_types, as_batch

#: What the repaired conversation ends with so far, and what may follow by inserting a turn or changing its role.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of edits, and of leaving a truncated turn in.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: Whatever still follows, the cheapest edits so far lead to a whole conversation for at most this much more than any others.
AT_MOST_DEARER = 7
BLANK = " \t\n\x0b\x0c\r"
MODULUS, BASE = (1 << 61) - 1, 1_000_003
REPAIRS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Edit:
    """The last edit of a list: ``D``\\ elete, ``I``\\ nsert, ``K``\\ eep or ``R``\\ erole."""

    __slots__ = ("sign", "depth", "hash", "back")

    def __init__(self, sign: str, before: Edit | None = None):
        self.sign, self.depth, self.hash, self.back = sign, 0, 0, []
        if before is not None:
            self.depth, self.hash = before.depth + 1, (before.hash * BASE + ord(sign)) % MODULUS
            step = before
            while True:
                self.back.append(step)
                k = len(self.back) - 1
                if k >= len(step.back):
                    break
                step = step.back[k]

    def cut(self, depth: int) -> Edit:
        """The list's first ``depth`` edits."""
        node = self
        while node.depth > depth:
            node = node.back[(node.depth - depth).bit_length() - 1]
        return node

    def text(self) -> str:
        signs, node = [], self
        while node.depth:
            signs.append(node.sign)
            node = node.back[0]
        return "".join(reversed(signs))


def same(a: Edit, b: Edit) -> bool:
    """Whether two lists of one length hold the same edits; it stops where they share their nodes."""
    while a is not b:
        if a.sign != b.sign:
            return False
        a, b = a.back[0], b.back[0]
    return True


def comes_first(x: Edit, y: Edit) -> bool:
    """Whether the edits ``x`` come before ``y`` in ASCII order."""
    depth = min(x.depth, y.depth)
    a, b = x.cut(depth), y.cut(depth)
    if a.hash == b.hash:
        return x.depth < y.depth if same(a, b) else x.text() < y.text()
    for k in reversed(range(len(a.back))):
        if k < len(a.back) and a.back[k].hash != b.back[k].hash:
            a, b = a.back[k], b.back[k]
    return a.sign < b.sign if a.sign != b.sign and same(a.back[0], b.back[0]) else x.text() < y.text()


class Conversation:
    """Takes the turns of one conversation in order. It keeps no text, only digests of what would be left."""

    def __init__(self):
        self.ends = {START: (0, Edit(""), hashlib.sha256())}
        self.insert()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.initial = 0, None
        self.first = self.last = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        words = text.rstrip(BLANK)
        fault = "blank" if not words else "duplicate" if again else "truncated" if words[-1] not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        self.edit(role, text, fault in ("blank", "duplicate"), TRUNCATED if fault == "truncated" else 0)

    def edit(self, role: str, text: str, delete: bool, extra: int) -> None:
        best: dict[int, tuple] = {}
        for end, (cost, edits, _) in self.ends.items():
            offer(best, end, cost + DELETE, Edit("D", edits), end, None)
            if not delete:
                after, initial = FOLLOWS[end], role[:1]
                offer(best, after, cost + REROLE + extra, Edit("R", edits), end, NAMES[after])
                if initial == NAMES[after][0]:
                    offer(best, after, cost + extra, Edit("K", edits), end, role)
                elif end == START and initial == "s":
                    offer(best, SYSTEM, cost + extra, Edit("K", edits), end, role)
        limit = min(b[0] for b in best.values()) + AT_MOST_DEARER
        self.ends = {end: (cost, edits, self.written(before, name, text)) for end, (cost, edits, before, name) in best.items() if cost <= limit}
        self.insert()

    def insert(self) -> None:
        """Let inserted turns lead to other ends, until none gets cheaper or comes first."""
        found = True
        while found:
            found = False
            for end in list(self.ends):
                cost, edits, _ = self.ends[end]
                after = FOLLOWS[end]
                known = self.ends.get(after)
                if known and known[0] < cost + INSERT:
                    continue
                new = Edit("I", edits)
                if known is None or cost + INSERT < known[0] or comes_first(new, known[1]):
                    self.ends[after] = (cost + INSERT, new, self.written(end, NAMES[after], ""))
                    found = True

    def written(self, end: int, role: str | None, text: str):
        """The digest of the conversation that ends with ``end``, with a turn added unless ``role`` is None."""
        digest = self.ends[end][2]
        if role is not None:
            digest = digest.copy()
            digest.update(f"{'' if end == START else chr(10)}{role}:{text}".encode())
        return digest

    def result(self) -> tuple:
        whole = [self.ends[end] for end in (START, ASSISTANT) if end in self.ends]
        cost, edits, digest = whole[0]
        for other in whole[1:]:
            if other[0] < cost or other[0] == cost and comes_first(other[1], edits):
                cost, edits, digest = other
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, cost, edits.text(), digest.hexdigest())


def offer(best: dict[int, tuple], end: int, cost: int, edits: Edit, before: int, name: str | None) -> None:
    known = best.get(end)
    if known is None or cost < known[0] or cost == known[0] and comes_first(edits, known[1]):
        best[end] = (cost, edits, before, name)


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), a null one included.

    It tells how many turn numbers are missing (``gaps``), counts the turns whose first
    fault is being blank, a duplicate of an earlier one, or cut off before
    ``.``, ``!`` or ``?``, and the neighbours whose roles can't follow each
    other (``illegal``). ``audit`` spells the cheapest edits (ASCII-least of equal ones) and
    ``repaired_sha256`` digests the turns that they leave, each as ``role:text``.

    Turns are taken by number, null first; those with the same number by role
    and text. A null role or text counts as one space. Turns are sorted on disk
    and streamed, and only edits are held, so a conversation of any length can
    be repaired; its digest needs all of it to pass through one task in order.
    """
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    # both the search for duplicates and the repair find all turns of a conversation in one partition
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "again"]
    ordered = filled.repartition("conv_id").withColumn("again", earlier > 1).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, now = None, None
        for batch in batches:
            done = []
            for conv_id, turn, role, text, again in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "again")), strict=True):
                if now is None or conv_id != open_id:
                    if now:
                        done.append((open_id, *now.result()))
                    open_id, now = conv_id, Conversation()
                now.add(turn, role, text, again)
            yield as_batch(done, types)
        if now:
            yield as_batch([(open_id, *now.result())], types)

    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, {REPAIRS}"
    types = arrow_types(turns.sparkSession, schema)
    return ordered.mapInArrow(run, schema)
