"""Repair of damaged conversations with the fewest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from merchlens.llm.common import ASCII_SPACE, saved

#: Where a conversation stands: nothing said yet, then who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
_ENDS = (START, ASSISTANT)
#: Who speaks after an inserted or reassigned turn: the user, or the assistant after the user.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
_NEVER = 1 << 20

#: A turn as one symbol: a turn that must go, or the initial of its role and whether it is cut off.
MUST_GO = 8
_INITIALS = {"s": 0, "u": 1, "a": 2}
_SYMBOLS = 9

Costs = tuple[int, int, int, int]


def symbol(role: str, truncated: bool) -> int:
    return 2 * _INITIALS.get(role[:1], 3) + truncated


def kept_state(state: int, sign: int) -> int | None:
    """Who spoke last after a turn is kept as it is, or None if it may not stand there."""
    spoken = {0: SYSTEM, 1: USER, 2: ASSISTANT}.get(sign // 2)
    if spoken == SYSTEM:
        return SYSTEM if state == START else None
    return spoken if spoken == _NEXT[state] else None


def with_insertions(costs: list[int]) -> Costs:
    """Costs to the end from every state when turns may be inserted first."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT + costs[USER])
    return (min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant)


#: Costs from every state once no turn is left.
AT_END = with_insertions([0 if s in _ENDS else _NEVER for s in range(4)])


def before_turn(sign: int, after: Costs) -> Costs:
    """Costs to the end from every state before a turn, from those after it."""
    costs = []
    for state in range(4):
        best = DELETE + after[state]
        if sign != MUST_GO:
            best = min(best, REROLE + sign % 2 * TRUNCATED + after[_NEXT[state]])
            if (kept := kept_state(state, sign)) is not None:
                best = min(best, sign % 2 * TRUNCATED + after[kept])
        costs.append(best)
    return with_insertions(costs)


class BlockTables:
    """Cheapest edits of a sequence of turns, a block of turns at a time.

    Only the differences between the costs of the four states matter to the
    turns before, and few different cost vectors remain once the smallest cost
    is taken out of them. So the way from the vector after a block to the
    vector before it, and the cost that is taken out, are tabulated for every
    block of ``length`` symbols and every vector. A sequence is then walked from
    its end by one lookup a block. To read the edits off, each block is expanded
    backward once more into the vectors between its turns.
    """

    def __init__(self, length: int = 4) -> None:
        self.length = length
        self.vectors: list[Costs] = []
        number: dict[Costs, int] = {}

        def known(costs: Costs) -> tuple[int, int]:
            least = min(costs)
            vector = tuple(c - least for c in costs)
            if vector not in number:
                number[vector] = len(self.vectors)
                self.vectors.append(vector)
            return number[vector], least

        self.end, _ = known(AT_END)
        turns, done = [], 0
        while done < len(self.vectors):
            turns.append([known(before_turn(sign, self.vectors[done])) for sign in range(_SYMBOLS)])
            done += 1
        step = np.array(turns, np.int64)  # vector, symbol, (vector before, cost taken out)
        self.before, self.taken = step[..., 0], step[..., 1]
        self.block_before, self.block_taken = self.before, self.taken
        for _ in range(length - 1):  # one more symbol in front of every block
            first = self.before[self.block_before]
            cost = self.taken[self.block_before] + self.block_taken[..., None]
            self.block_before = first.transpose(0, 2, 1).reshape(len(self.vectors), -1)
            self.block_taken = cost.transpose(0, 2, 1).reshape(len(self.vectors), -1)
        self.expanded = cache(self._expand)

    def _expand(self, block: bytes, after: int, state: int) -> tuple[str, int]:
        """The edits within a block entered in ``state``, and the state it is left in."""
        costs = [self.vectors[after]]
        for sign in reversed(block):
            costs.append(before_turn(sign, costs[-1]))
        costs.reverse()
        edits = []
        for i, sign in enumerate(block):
            while True:  # ties go to the first letter: D, I, K, R
                left, after_turn = costs[i][state], costs[i + 1]
                if left == DELETE + after_turn[state]:
                    edits.append("D")
                elif left == INSERT + costs[i][_NEXT[state]]:
                    edits.append("I")
                    state = _NEXT[state]
                    continue
                elif (kept := kept_state(state, sign)) is not None and (
                        left == sign % 2 * TRUNCATED + after_turn[kept]):
                    edits.append("K")
                    state = kept
                else:
                    edits.append("R")
                    state = _NEXT[state]
                break
        return "".join(edits), state

    def repair(self, signs: bytes) -> tuple[int, str]:
        """The least cost of a legal conversation, and its edits; ties give the least text."""
        odd = len(signs) % self.length
        places = np.frombuffer(signs[odd:], np.uint8).reshape(-1, self.length).astype(np.int64)
        codes = (places @ (_SYMBOLS ** np.arange(self.length)[::-1])).tolist()
        vector, cost, after = self.end, 0, []
        for code in reversed(codes):
            after.append(vector)
            cost += int(self.block_taken[vector, code])
            vector = int(self.block_before[vector, code])
        blocks = [signs[i:i + self.length] for i in range(odd, len(signs), self.length)]
        if odd:
            after.append(vector)
            blocks.insert(0, signs[:odd])
            for sign in reversed(signs[:odd]):
                cost += int(self.taken[vector, sign])
                vector = int(self.before[vector, sign])
        cost += self.vectors[vector][START]
        state, edits = START, []
        for block, following in zip(blocks, reversed(after), strict=True):
            part, state = self.expanded(block, following, state)
            edits.append(part)
        while state not in _ENDS:
            edits.append("I")
            state = _NEXT[state]
        return cost, "".join(edits)


class Faults:
    """What is wrong with one conversation, while its turns pass by in order.

    Of each turn, only a symbol and a digest are held, so that even very long
    conversations fit in memory.
    """

    def __init__(self, name: object) -> None:
        self.name, self.signs, self.seen = name, bytearray(), set()
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.numbers, self.first, self.last, self.initial = 0, None, None, None

    def add(self, turn: int | None, role: str, text: str) -> None:
        end = text.rstrip(ASCII_SPACE)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = ("blank" if not end else "duplicate" if digest in self.seen
                 else "truncated" if end[-1] not in ".!?" else None)
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        self.signs.append(MUST_GO if fault in ("blank", "duplicate") else symbol(role, bool(fault)))
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = role[:1]
        if turn is not None and turn != self.last:  # turns come in order
            self.numbers, self.last = self.numbers + 1, turn
            self.first = turn if self.first is None else self.first

    def row(self, tables: BlockTables) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.name, gaps, *self.counts.values(), *tables.repair(bytes(self.signs))


_FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _turns(turns: DataFrame) -> DataFrame:
    missing = F.lit(" ")
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", missing).alias("role"), F.coalesce("text", missing).alias("text"))


def _mapped(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]],
            columns: str) -> DataFrame:
    """``function`` over the rows of each task in their order; ``columns`` follow conv_id."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(columns).fields])
    fields = to_arrow_schema(schema)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = function(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        while held := list(islice(found, 1_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(
                zip(*held, strict=True), fields, strict=True)], schema=fields)

    return rows.mapInArrow(stream, schema)


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cost and cheapest edits per conversation: see ``audit_conversations``."""
    def audit(rows: Iterator[tuple]) -> Iterator[tuple]:
        tables = BlockTables()
        for name, own in groupby(rows, key=itemgetter(0)):
            faults = Faults(name)
            for _, turn, role, text in own:
                faults.add(turn, role, text)
            yield faults.row(tables)

    ordered = _turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return _mapped(ordered, audit, ", ".join(f"{x} long" for x in _FAULTS) + ", audit string")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conversation, position, edit, role, text) of the turns that stay.

    Before its turns, every conversation has a row with its edits.
    """
    for name, own in groupby(rows, key=itemgetter(0)):
        edits = next(own)[1]
        state, position = START, 0
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(own)[3:]
            if edit == "D":
                continue
            if edit == "K":
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            else:
                state = _NEXT[state]
                role = _ROLES[state]
            yield name, position, edit, role, text
            position += 1


def _with_edits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Turns in order, each conversation led by its edits, so that a task reads them as one stream."""
    edits = repairs.select("conv_id", "audit")
    return (edits.unionByName(_turns(turns), allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), "turn", "role", "text"))


def repair_conversations(turns: DataFrame, repairs: DataFrame | None = None) -> DataFrame:
    """The repaired turns themselves: conv_id, position (from 0), edit, role and text.

    The edits are ``repairs``, by default those of ``find_repairs``. Deleted turns are left out.
    """
    return _mapped(_with_edits(turns, repairs or find_repairs(turns)), _repaired,
                   "position long, edit string, role string, text string")


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as ``role:text`` lines; none where no turn is left."""
    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, own in groupby(_repaired(rows), key=itemgetter(0)):
            found = hashlib.sha256()
            for _, position, _, role, text in own:
                found.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield name, found.hexdigest()

    return _mapped(_with_edits(turns, repairs), digest, "repaired_sha256 string")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest edits that mend it.

    ``turns`` has conv_id, turn, role and text. A conversation is legal if an
    optional system turn is followed by user and assistant in turn, ending with
    the assistant, or if it is empty. A turn is kept for nothing, given to the
    other role for 2, or deleted for 3; an empty turn is inserted for 2. Blank
    turns and repeated ones (same role and text) have to be deleted, and a turn
    whose last character isn't one of ``.!?`` costs 1 unless it is deleted. See
    ``BlockTables`` for how the edits are found.

    Returns conv_id; gaps (missing turn numbers), blank, duplicate and truncated
    turns by their first fault, illegal (neighbours whose roles don't follow each
    other), cost, audit (initials of Delete, Insert, Keep and Rerole in order,
    the least text of the cheapest), and repaired_sha256 of the repaired
    ``role:text`` lines.

    A missing role or text is one space. A missing turn number comes first and
    makes no gap; rows without conv_id are one conversation. Turns of one number
    follow by role, then text. Conversations of ``conversations`` (conv_id)
    without any turn have zeros, no edits, and the digest of an empty text.
    """
    repairs = saved(find_repairs(turns), "conversation-repairs")
    digests = repaired_digests(turns, repairs)
    named = (conversations or repairs).select(F.col("conv_id").alias("id")).distinct()
    found = named.join(repairs, F.col("id").eqNullSafe(repairs["conv_id"]), "left").drop("conv_id")
    return found.join(digests, F.col("id").eqNullSafe(digests["conv_id"]), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(x, F.lit(0).cast("long")).alias(x) for x in _FAULTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
