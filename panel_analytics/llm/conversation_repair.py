"""Cheapest repair of broken conversations: drop, re-role or insert turns.

A sound conversation has an optional system turn and then user and assistant turns
in alternation, ending with the assistant; it may also be empty. Keeping a turn is
free, giving it another role costs 1, deleting it 2, inserting an empty one 5, and
keeping a truncated turn 5 more. Blank and repeated turns have to go. The cheapest
edits are a shortest path through the turns, found from the end backwards: a *cost
vector* says for each state of the grammar what the rest of the conversation costs.

A conversation can be longer than one task should read, so the turns are sorted over
all tasks and cut into chunks. A chunk's outcome depends on the cost vector that its
successor arrives at, which isn't known yet. Vectors that differ by a constant lead
to the same edits, so only a small number of them are different, and each chunk
starts from all of those speculatively. After a few turns most or all starting
vectors have led to the same one. Where they haven't, a fix-up pass starts the chunk
again from what its successor makes of them; passes double their reach and go on
until no chunk depends on its successor any more. The edits are then traced forward
along the stitched costs; what state a chunk begins in is found in the same way.

Of equally cheap repairs the one whose edit letters (D, I, K, R) come first in
alphabetical order counts. Turns are taken by turn number (nulls first), then role
and text. Null roles and texts count as one space. Rows without a conversation id
form a conversation of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F, types as T

from panel_analytics.llm.tables import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Turns and bytes of text after which a chunk is full.
CHUNK_TURNS = 1000
CHUNK_BYTES = 1 << 20

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state that an inserted or re-roled turn leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: What inserted turns cost until the conversation may end.
FINAL = (0, 2 * INSERT, INSERT, 0)
#: How a turn is encoded in a chunk: must go, or the role's initial, in upper case if truncated.
GONE = "-"
TURN_KINDS = GONE + "suaoSUAO"
LEGAL = {"su", "ua", "au"}


def _options(kind: str, state: int) -> list[tuple[str, int, int]]:
    """The edits that consume a turn: letter, cost and next state."""
    edits = [("D", DELETE, state)]
    if kind != GONE:
        extra = TRUNCATED if kind.isupper() else 0
        role = kind.lower()
        if role == "s" and state == START:
            edits.append(("K", KEEP + extra, SYSTEM))
        if role in "ua" and {"u": USER, "a": ASSISTANT}[role] == NEXT[state]:
            edits.append(("K", KEEP + extra, NEXT[state]))
        edits.append(("R", REROLE + extra, NEXT[state]))
    return edits


def _before(kind: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
    """The cost vector before a turn, and for each state the edits up to and with that turn."""
    consumed = [min(cost + after[to] for _, cost, to in _options(kind, s)) for s in range(4)]
    costs = list(consumed)
    for _ in range(3):
        costs = [min(costs[s], INSERT + costs[NEXT[s]]) for s in range(4)]
    edits = []
    for start in range(4):
        letters, state, done = "", start, False
        while not done:
            choices = [(x, to, True) for x, cost, to in _options(kind, state) if cost + after[to] == costs[state]]
            if INSERT + costs[NEXT[state]] == costs[state]:
                choices.append(("I", NEXT[state], False))
            letter, state, done = min(choices)
            letters += letter
        edits.append((letters, state))
    return tuple(costs), edits


@cache
def repair_steps() -> tuple[dict[str, list[int]], dict[str, list[list[tuple[str, int]]]]]:
    """For each kind of turn: the vector before it by the vector after it, and the edits.

    Vectors are numbered, the one at the end of a conversation is 0. They are taken
    without their common constant, which leaves a few dozen of them.
    """
    vectors, numbers = [FINAL], {FINAL: 0}
    before: dict[str, list[int]] = {k: [] for k in TURN_KINDS}
    edits: dict[str, list[list[tuple[str, int]]]] = {k: [] for k in TURN_KINDS}
    for vector in vectors:  # grows while it is read
        for kind in TURN_KINDS:
            costs, chosen = _before(kind, vector)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in numbers:
                numbers[costs] = len(vectors)
                vectors.append(costs)
            before[kind].append(numbers[costs])
            edits[kind].append(chosen)
    return before, edits


def backwards(turns: str, vector: int) -> list[int]:
    """The vectors after each turn of a chunk and, last, the one before its first turn."""
    before, _ = repair_steps()
    found = [vector]
    for kind in reversed(turns):
        found.append(before[kind][found[-1]])
    return found


def speculate(turns: str) -> list[int]:
    """The vector before a chunk for every vector after it; equal ones are followed once."""
    before, _ = repair_steps()
    at = list(range(len(before[GONE])))
    for i in range(len(turns) - 1, -1, -1):
        step = before[turns[i]]
        at = [step[v] for v in at]
        if len(set(at)) == 1:
            return [backwards(turns[:i], at[0])[-1]] * len(at)
    return at


def trace(turns: str, vector: int, state: int) -> tuple[list[str], int]:
    """The edits up to and with each turn of a chunk, and the state after it."""
    _, edits = repair_steps()
    after = backwards(turns, vector)
    out = []
    for i, kind in enumerate(turns):
        letters, state = edits[kind][after[len(turns) - 1 - i]][state]
        out.append(letters)
    return out, state


CHUNK = {
    "conv_id": "long", "chunk": "long", "whole": "boolean", "turns": "string",
    "roles": "array<string>", "texts": "array<string>",
    "low": "long", "high": "long", "numbers": "long", "first_role": "string", "last_role": "string",
    "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
}
_ARROW = {
    "long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "array<string>": pa.list_(pa.string())
}
_last_word_byte = re.compile(r"[^ \t-\r](?=[ \t-\r]*\Z)")


class _Chunk:
    """Turns of one conversation, in order, with what is wrong with them."""

    def __init__(self, conversation: int | None, number: int, at_edge: bool):
        self.size = 0
        self.at_edge = at_edge
        self.kinds: list[str] = []
        self.row = dict.fromkeys(CHUNK) | {
            "conv_id": conversation, "chunk": number, "roles": [], "texts": [],
            "numbers": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0,
        }

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        row = self.row
        last = _last_word_byte.search(text)
        fault = "blank" if last is None else "duplicate" if repeated else "truncated" if last[0] not in ".!?" else ""
        if fault:
            row[fault] += 1
        gone = fault in ("blank", "duplicate")
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        self.kinds.append(GONE if gone else initial.upper() if fault else initial)
        row["roles"].append("" if gone else role)
        row["texts"].append("" if gone else text)
        if row["first_role"] is None:
            row["first_role"] = role[:1]
        else:
            row["illegal"] += row["last_role"] + role[:1] not in LEGAL
        row["last_role"] = role[:1]
        if turn is not None and turn != row["high"]:
            row["numbers"] += 1
            row["low"] = turn if row["low"] is None else row["low"]
            row["high"] = turn
        self.size += len(text)

    def full(self, most_turns: int) -> bool:
        return len(self.kinds) >= most_turns or self.size > CHUNK_BYTES

    def closed(self, ended: bool) -> dict:
        """The chunk's row. It is known to be whole if its conversation began and ended around it."""
        return self.row | {"turns": "".join(self.kinds), "whole": ended and not self.at_edge}


def _chunks(batches: Iterator[pa.RecordBatch], most_turns: int) -> Iterator[pa.RecordBatch]:
    """Cuts sorted turns into chunks."""
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in CHUNK.items()])
    number = TaskContext.get().partitionId() << 32
    done: list[dict] = []
    held = 0
    own: _Chunk | None = None
    before: tuple | None = None
    for batch in batches:
        for conv, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns)):
            other = own is not None and own.row["conv_id"] != conv
            if own is None or other or own.full(most_turns):
                if own is not None:
                    done.append(own.closed(ended=other))
                    held += own.size
                    if held > CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, held = [], 0
                number += 1
                own = _Chunk(conv, number, at_edge=not other)
            own.add(turn, role, text, repeated or before == (conv, role, text))
            before = (conv, role, text)
    if own is not None:
        done.append(own.closed(ended=False))
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def _cut(turns: DataFrame, most_turns: int) -> DataFrame:
    """Sorts turns over all tasks and cuts them into chunks, numbered in order."""
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    said = [F.xxhash64("role", "text"), F.xxhash64("text", "role")]
    order = F.coalesce("turn", F.lit(-(1 << 63)))
    again = (
        turns.groupBy(F.col("conv_id").alias("same_conv"), *[x.alias(f"said_{i}") for i, x in enumerate(said)])
        .agg(F.min(order).alias("first_said"), F.count(F.lit(1)).alias("times"))
        .where("times > 1")
    )
    same = F.col("conv_id").eqNullSafe(F.col("same_conv"))
    for i, x in enumerate(said):
        same = same & (x == F.col(f"said_{i}"))
    # Repeats with one turn number are neighbours and told apart when chunks are cut.
    marked = turns.join(again, same, "left").select(
        *turns.columns, F.coalesce(order > F.col("first_said"), F.lit(False)).alias("repeated")
    )
    parts = max(1, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = ["conv_id", "turn", "role"]
    return (
        marked.repartitionByRange(parts, *keys, F.substring("text", 1, 40))
        .sortWithinPartitions(*keys, "text")
        .mapInArrow(partial(_chunks, most_turns=most_turns), ", ".join(f"{name} {kind}" for name, kind in CHUNK.items()))
    )


_NUMBERS = T.ArrayType(T.IntegerType())
REPAIRED = "conv_id long, chunk long, audit string, cost long, repaired string"


@F.udf(_NUMBERS)
def _speculate(turns):
    return speculate(turns)


@F.udf(_NUMBERS)
def _states(turns, vector):
    return [trace(turns, vector, state)[1] for state in range(4)]


def _settle(maps: DataFrame, reach: int) -> DataFrame:
    """Replaces each chunk's ``map`` by its outcome given all chunks on one side of it.

    ``map`` says what a chunk makes of each number that its neighbour at distance
    ``reach`` (1 or -1) may hand on. A map that makes the same of all is settled.
    Each pass starts the others from the map of the chunk where their reach ends.
    """
    while not maps.where("not settled").isEmpty():
        fed = maps.select(
            F.col("conv_id").alias("fed_conv"), (F.col("at") - reach).alias("fed_at"),
            F.col("map").alias("fed"), F.col("settled").alias("fed_settled"),
        )
        restarted = F.transform("fed", lambda number: F.get("map", number))
        maps = stored(
            maps.join(fed, F.col("conv_id").eqNullSafe(F.col("fed_conv")) & (F.col("at") == F.col("fed_at")), "left")
            .withColumn("map", F.when(F.col("settled"), F.col("map")).otherwise(restarted))
            .withColumn("settled", F.col("settled") | F.col("fed_settled") | _constant())
            .drop(*fed.columns),
            "conversation-fix-up",
        )
        reach *= 2
    return maps


def _constant():
    return F.array_min("map") == F.array_max("map")


def _stitched(places: DataFrame) -> DataFrame:
    """For the chunks of divided conversations, the vector after and the state before them."""
    first, outcome = F.lit(0), F.get("map", F.lit(0))
    line = Window.partitionBy("conv_id").orderBy("at")

    def known(at_end):
        """At its end of the conversation a chunk starts from number 0 and nothing else."""
        return F.when(at_end, F.array_repeat(outcome, F.size("map"))).otherwise(F.col("map"))

    costs = (
        places.where("pieces > 1")
        .withColumn("map", _speculate("turns"))
        .withColumn("map", known(F.col("at") == F.col("pieces")))
        .withColumn("settled", _constant())
    )
    costs = _settle(stored(costs, "conversation-costs"), 1)
    states = (
        costs.withColumn("vector", F.coalesce(F.lead(outcome).over(line), first))
        .withColumn("map", _states("turns", "vector"))
        .withColumn("map", known(F.col("at") == 1))
        .withColumn("settled", _constant())
    )
    states = _settle(stored(states, "conversation-states"), -1)
    return states.select("chunk", "vector", F.coalesce(F.lag(outcome).over(line), first).alias("state"))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies the edits to each chunk; ``repaired`` is null if no turn is left."""
    prices = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
    for batch in batches:
        rows = []
        for conv, chunk, turns, roles, texts, last, vector, state in zip(*(c.to_pylist() for c in batch.columns)):
            steps, end = trace(turns, vector, state)
            if last:
                while end not in (START, ASSISTANT):
                    end = NEXT[end]
                    steps[-1] += "I"
            lines, cost = [], 0
            for kind, letters, role, text in zip(turns, steps, roles, texts):
                for letter in letters:
                    cost += prices[letter]
                    if letter == "D":
                        continue
                    state = SYSTEM if letter == "K" and kind in "sS" else NEXT[state]
                    if letter == "I":
                        lines.append(f"{ROLES[state]}:")
                        continue
                    cost += TRUNCATED * kind.isupper()
                    lines.append(f"{role if letter == 'K' else ROLES[state]}:{text}")
            rows.append((conv, chunk, "".join(steps), cost, "\n".join(lines) if lines else None))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", "chunk", "audit", "cost", "repaired"]
            )


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes divided conversations chunk by chunk as they stream by in order."""
    names = ["conv_id", "audit", "cost", "repaired_sha256"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string()]
    own: int | None = None
    audit: list[str] = []
    cost, digest, begun = 0, hashlib.sha256(), False

    def finished() -> pa.RecordBatch:
        row = (own, "".join(audit), cost, digest.hexdigest())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    for batch in batches:
        for conv, edits, price, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audit and conv != own:
                yield finished()
                audit, cost, digest, begun = [], 0, hashlib.sha256(), False
            own, cost = conv, cost + price
            audit.append(edits)
            if text is not None:
                digest.update(b"\n" * begun + text.encode())
                begun = True
    if audit:
        yield finished()


def _faults(chunks: DataFrame) -> DataFrame:
    """Gaps and faults of each conversation, those between its chunks included."""
    line = Window.partitionBy("conv_id").orderBy("chunk")
    counted = ["blank", "duplicate", "truncated"]
    light = chunks.select("conv_id", "chunk", "low", "high", "numbers", "first_role", "last_role", "illegal", *counted)
    met = F.concat(F.lag("last_role").over(line), "first_role")
    joints = light.withColumn("bad_joint", F.coalesce(~met.isin(*LEGAL), F.lit(False)).cast("long")).withColumn(
        "same_number", F.coalesce(F.lag("high").over(line) == F.col("low"), F.lit(False)).cast("long")
    )
    span = F.max("high") - F.min("low") + 1 - F.sum(F.col("numbers") - F.col("same_number"))
    return joints.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in counted],
        F.sum(F.col("illegal") + F.col("bad_joint")).alias("illegal"),
    )


def repair_conversations(
    turns: DataFrame, conversations: DataFrame | None = None, chunk_turns: int = CHUNK_TURNS
) -> DataFrame:
    """What is wrong with each conversation of ``turns`` and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns for each
    conversation the missing turn numbers (``gaps``), the number of blank, repeated
    and truncated turns (the first fault of a turn counts) and of neighbours whose
    roles may not follow each other, the ``cost`` and ``audit`` of the repair, and
    the SHA-256 of the repaired ``role:text`` lines. With ``conversations``, those of
    its ``conv_id`` that have no turns come back as sound and empty.
    """
    chunks = stored(_cut(turns, chunk_turns), "conversation-chunks")
    line = Window.partitionBy("conv_id")
    places = stored(
        chunks.where("not whole")
        .select("conv_id", "chunk", "turns")
        .withColumn("at", F.row_number().over(line.orderBy("chunk")))
        .withColumn("pieces", F.count(F.lit(1)).over(line)),
        "conversation-places",
    )
    divided = chunks.where("not whole").join(places.select("chunk", "at", "pieces"), "chunk")
    turn_lists = ["conv_id", "chunk", "turns", "roles", "texts"]
    alone = chunks.where("whole").select(*turn_lists).unionByName(divided.where("pieces = 1").select(*turn_lists))
    start = [F.lit(True).alias("last"), F.lit(0).alias("vector"), F.lit(START).alias("state")]
    alone = alone.select("*", *start).mapInArrow(_repair, REPAIRED)
    stitched = divided.join(_stitched(places), "chunk").select(
        *turn_lists, (F.col("at") == F.col("pieces")).alias("last"), "vector", "state"
    )
    long_ones = (
        stitched.mapInArrow(_repair, REPAIRED)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "chunk")
        .drop("chunk")
        .mapInArrow(_joined, "conv_id long, audit string, cost long, repaired_sha256 string")
    )
    repaired = alone.select(
        "conv_id", "audit", "cost", F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256")
    ).unionByName(long_ones)
    faults = _faults(chunks).withColumnRenamed("conv_id", "faulty")
    found = repaired.join(faults, F.col("conv_id").eqNullSafe(F.col("faulty"))).drop("faulty")
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long").alias("known")).distinct()
        found = every.join(found, F.col("known").eqNullSafe(F.col("conv_id")), "left").withColumn("conv_id", F.col("known"))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
