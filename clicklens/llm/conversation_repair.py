"""Repair of conversations whose turns are missing, empty, repeated, cut off or mislabelled.

A good conversation is empty, or has an optional system turn and then user and
assistant turns in alternation. Dynamic programming over the turns finds the cheapest
edits that lead there. Its states are the roles the last turn may have, and each holds
the edits so far as a node of a tree: prefixes that states share are stored once.
Ties go to the edits that come first in the alphabet. To compare two edit strings,
their longest common prefix is searched through the nodes' ancestors by rolling hash,
and equal hashes are checked letter by letter.

The search reads a few numbers and a digest per turn, never texts. Those are joined to
the turns that stay, and repaired conversations are written turn by turn.
"""

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.common import cut_lineage

#: What an edit costs. A turn that was cut off and isn't deleted costs CUT_OFF more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
BLANK, REPEATED, TRUNCATED = "blank", "duplicate", "truncated"
#: From the state after a turn (its role's initial, "" at the start) to the next.
_NEXT = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}
_ROLES = {"u": "user", "a": "assistant"}
_PRIME = (1 << 61) - 1

SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_PLAN = f"conv_id long, place long, role string, digest binary, {SUMMARY}"
_ROWS_OUT = 10_000


class EditStrings:
    """Strings that grow at their end and share their beginnings.

    Every node knows its parent and one far ancestor. How far depends on its depth
    alone, such that any ancestor is reached in a logarithmic number of steps."""

    def __init__(self, prime: int = _PRIME):
        self.prime = prime
        self.parent, self.far, self.depth, self.hash = (array("q", [0]) for _ in range(4))
        self.letter = bytearray(1)
        self.equal = set()

    def add(self, node: int, letter: int) -> int:
        """The node of ``node``'s string with one more letter."""
        depth, far = self.depth, self.far[node]
        even = depth[node] - depth[far] == depth[far] - depth[self.far[far]]
        self.parent.append(node)
        self.far.append(self.far[far] if even else node)
        self.hash.append((self.hash[node] * 1_000_003 + letter) % self.prime)
        self.letter.append(letter)
        depth.append(depth[node] + 1)
        return len(depth) - 1

    def same(self, a: int, b: int) -> bool:
        """Whether two nodes of equal depth hold equal strings."""
        if a == b:
            return True
        if self.hash[a] != self.hash[b]:
            return False
        x, y = a, b
        while x != y and (x, y) not in self.equal:
            if self.letter[x] != self.letter[y]:
                return False
            x, y = self.parent[x], self.parent[y]
        self.equal.add((a, b))
        return True

    def _cut(self, node: int, depth: int) -> int:
        """The ancestor of ``node`` at ``depth``."""
        while self.depth[node] > depth:
            node = self.far[node] if self.depth[self.far[node]] >= depth else self.parent[node]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether ``a``'s string comes before ``b``'s."""
        shorter = self.depth[a] < self.depth[b]
        depth = min(self.depth[a], self.depth[b])
        a, b = self._cut(a, depth), self._cut(b, depth)
        if self.same(a, b):
            return shorter
        while not self.same(self.parent[a], self.parent[b]):
            far = self.far if not self.same(self.far[a], self.far[b]) else self.parent
            a, b = far[a], far[b]
        return self.letter[a] < self.letter[b]

    def string(self, node: int) -> str:
        out = bytearray()
        while node:
            out.append(self.letter[node])
            node = self.parent[node]
        return out[::-1].decode()


class Repair:
    """The cheapest edits of one conversation, fed turn by turn."""

    def __init__(self, prime: int = _PRIME):
        self.strings = EditStrings(prime)
        self.best = self._with_inserts({"": (0, 0)})

    def _offer(self, best: dict, state: str, cost: int, node: int, letter: str) -> bool:
        held = best.get(state)
        if held is not None and held[0] < cost:
            return False
        node = self.strings.add(node, ord(letter))
        if held is not None and held[0] == cost and not self.strings.before(node, held[1]):
            return False
        best[state] = cost, node
        return True

    def _with_inserts(self, best: dict) -> dict:
        changed = True
        while changed:
            changed = False
            for state, (cost, node) in list(best.items()):
                new = "a" if state == "u" else "u"
                changed |= self._offer(best, new, cost + INSERT, node, "I")
        return best

    def turn(self, initial: str, fault: str | None) -> None:
        best = {}
        for state, (cost, node) in self.best.items():
            self._offer(best, state, cost + DELETE, node, "D")
            if fault not in (BLANK, REPEATED):
                more = cost + (CUT_OFF if fault == TRUNCATED else 0)
                if (state, initial) in _NEXT:
                    self._offer(best, initial, more + KEEP, node, "K")
                self._offer(best, "a" if state == "u" else "u", more + REROLE, node, "R")
        self.best = self._with_inserts(best)

    def result(self) -> tuple[int, str]:
        """The cost and the edits' initials in order."""
        (cost, node), other = self.best[""], self.best.get("a")
        if other is not None and (other[0] < cost or other[0] == cost and self.strings.before(other[1], node)):
            cost, node = other
        return cost, self.strings.string(node)


def _repair_conversation(turns: Iterator[tuple]) -> Iterator[tuple]:
    """``(place, role, digest)`` of every turn that the repaired conversation has, then
    its summary. ``turns`` yields ``(turn, role, fault, digest)`` in order."""
    repair, seen, kept, numbers = Repair(), set(), [], [None, None, 0]
    faults = {BLANK: 0, REPEATED: 0, TRUNCATED: 0}
    illegal, before = 0, None
    for turn, role, fault, digest in turns:
        if fault != BLANK and digest in seen:
            fault = REPEATED
        seen.add(digest)
        if fault is not None:
            faults[fault] += 1
        initial = role[:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if turn is not None and turn != numbers[1]:
            numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
        repair.turn(initial, fault)
        kept.append((role, digest))
    cost, audit = repair.result()
    source, place, last = iter(kept), 0, ""
    for edit in audit:
        role, digest = (None, None) if edit == "I" else next(source)
        if edit != "D":
            last = role[:1] if edit == "K" else "a" if last == "u" else "u"
            yield place, role if edit == "K" else _ROLES[last], digest
            place += 1
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers[2] else 0
    yield gaps, faults[BLANK], faults[REPEATED], faults[TRUNCATED], illegal, cost, audit


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of a task, whose turns arrive in order."""
    turns = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    upcoming = next(turns, None)

    def of(conversation: int) -> Iterator[tuple]:
        nonlocal upcoming
        while upcoming is not None and upcoming[0] == conversation:
            yield upcoming[1:]
            upcoming = next(turns, None)

    schema = pa.schema(
        [("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("digest", pa.binary())]
        + [(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in SUMMARY.split(", ")]
    )
    out = []
    while upcoming is not None:
        conversation = upcoming[0]
        for row in _repair_conversation(of(conversation)):
            out.append((conversation, *row, *[None] * 7) if len(row) == 3 else (conversation, None, None, None, *row))
            if len(out) >= _ROWS_OUT:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find and repair the faults of conversations (``conv_id``, ``turn``, ``role``,
    ``text``), taken in the order of ``turn``, nulls first, then ``role`` and ``text``.

    A turn is blank without a visible character, a duplicate if its role and text came
    before, truncated if its last visible character doesn't end a sentence; the first
    fault counts. Blank turns and duplicates are deleted.

    Returns a summary per conversation and the turns of all repaired conversations.
    Summary: ``gaps`` (turn numbers without a turn), turns by fault, ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``, the
    edits' initials in order: Keep, Rerole, Delete, Insert. Turns: ``conv_id``,
    ``place`` from 0, ``role``, ``text`` (empty if inserted).

    A null role or text counts as one space. Turns without a ``conv_id`` belong to no
    conversation. Repeated rows are duplicates. No turns: two empty results."""
    given = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    # The length keeps role and text apart.
    digest = F.unhex(F.sha2(F.concat_ws("|", F.length("role"), "role", "text"), 256))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest"]
    plan = cut_lineage(
        given.select("conv_id", "turn", "role", fault.alias("fault"), digest.alias("digest"))
        .repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_plan, _PLAN)
    )
    texts = given.select("conv_id", digest.alias("digest"), "text").groupBy("conv_id", "digest").agg(F.first("text").alias("text"))
    repaired = plan.where("place is not null").select("conv_id", "place", "role", "digest").join(texts, ["conv_id", "digest"], "left")
    return (
        plan.where("place is null").select("conv_id", *(c.split()[0] for c in SUMMARY.split(", "))),
        repaired.select("conv_id", "place", "role", F.coalesce("text", F.lit("")).alias("text")),
    )


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state, ids, digests = None, None, [], []
    for batch in batches:
        for conversation, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conversation != current:
                if state is not None:
                    ids.append(current)
                    digests.append(state.hexdigest())
                current, state = conversation, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
    if state is not None:
        ids.append(current)
        digests.append(state.hexdigest())
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])


def conversation_checksums(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its lines ``role:text``, joined by newlines.
    Texts stream through the hash; no conversation is held as a whole."""
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "role", "text").mapInArrow(_hash, "conv_id long, sha256 string")
