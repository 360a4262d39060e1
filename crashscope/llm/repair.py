"""Repair the structure of conversations with the cheapest edits.

A sound conversation is a system turn, if any, then user and assistant turns in
alternation, from a user's to an assistant's. A turn is at fault if it is blank, repeats
an earlier one, or ends without a full stop, question or exclamation mark. The edits and what they cost:

    K  keep the turn                                   0
    R  give it the role user or assistant              2
    D  delete it                                       3
    I  insert a turn without text, user or assistant   2

Blank and repeated turns have to go, and a truncated turn that stays costs 1 more.

All repairs of a conversation are the paths through a lattice of its turns, each with four
nodes for what the repaired conversation ends with so far. The cheapest is found by an auction: every node has a
price, never above the cost from there to the end. A path grows from a node along the arc
with the smallest sum of cost and next price. Where that sum exceeds the price of the path's last
node, the price rises to it and the path shrinks by that node. Once the path reaches a node with a final price,
all its prices are final. Paths start from the last turn's nodes first, so each is short. The arcs whose
cost equals the difference of their prices then make up all the cheapest repairs, and the one
whose letters come first in ASCII order is taken.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from crashscope.llm.texts import WHITE_SPACE
from crashscope.operators.execution import materialize

BLANK, TRUNCATED, REPEATED = "blank", "truncated", "duplicate"
KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
LEGAL_PAIRS = {"su", "ua", "au"}

# What the repaired conversation ends with: nothing yet, a system, a user or an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# The role that must follow each, and what the conversation ends with then.
_NEXT = [("user", _USER), ("user", _USER), ("assistant", _ASSISTANT), ("user", _USER)]


def edits(turns: list[tuple[str, str | None]], node: int) -> Iterator[tuple[str, int, int]]:
    """The edits open at a lattice node as (letter, cost, next node), in ASCII order.

    turns holds each turn's role initial and fault; node is 4 * (turns done) + what the
    repaired conversation ends with.
    """
    at, ends_with = divmod(node, 4)
    role, then = _NEXT[ends_with]
    if at < len(turns):
        yield DELETE, DELETE_COST, node + 4
    yield INSERT, INSERT_COST, 4 * at + then
    if at < len(turns):
        initial, fault = turns[at]
        if fault in (BLANK, REPEATED):
            return
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial == role[0]:
            yield KEEP, more, 4 * (at + 1) + then
        elif initial == "s" and ends_with == _START:
            yield KEEP, more, 4 * (at + 1) + _SYSTEM
        yield RENAME, RENAME_COST + more, 4 * (at + 1) + then


def final_prices(turns: list[tuple[str, str | None]]) -> array:
    """The least cost from every lattice node to the end of a sound conversation."""
    last = 4 * len(turns)
    prices = array("q", bytes(8 * (last + 4)))
    final = bytearray(last + 4)
    final[last + _START] = final[last + _ASSISTANT] = 1
    for layer in range(last, -1, -4):
        if layer < last:  # no node can be cheaper than the cheapest one after the turn
            prices[layer : layer + 4] = array("q", [min(prices[layer + 4 : layer + 8])] * 4)
        for node in range(layer, layer + 4):
            path = [node]
            while not final[path[-1]]:
                end = path[-1]
                least, after = min((cost + prices[n], n) for _, cost, n in edits(turns, end))
                if prices[end] < least:
                    prices[end] = least
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(after)
            for n in path:
                final[n] = 1
    return prices


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The cost of the cheapest repair and its letters, the first in ASCII order among equals."""
    prices = final_prices(turns)
    node, letters, ends = 0, [], (4 * len(turns) + _START, 4 * len(turns) + _ASSISTANT)
    while node not in ends:
        letter, node = next((letter, n) for letter, cost, n in edits(turns, node) if prices[node] == cost + prices[n])
        letters.append(letter)
    return prices[0], "".join(letters)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _in_order(turns: DataFrame, *columns: Column) -> DataFrame:
    """Whole conversations in each partition, their turns in order."""
    return turns.select("conv_id", *columns).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")


def _named(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    roles, texts = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(roles).cast("string"), F.lit(":"), roles, texts), 256))
    return turns.filter(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), roles.alias("role"), texts.alias("text"), digest.alias("digest")
    )


def conversation_repairs(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The faults of every conversation and the edits that repair it.

    Columns: conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate and truncated
    (turns by their first fault in this order); illegal (neighbours whose roles may not follow each other); cost
    and edits, one letter for each.

    Turns go by turn number, a null first; those that share one by role, then by a digest of role and text. A null
    role or text counts as empty; roles are known by their first letters s, u and a. Rows
    without a conv_id belong to no conversation. A turn takes a task a few dozen bytes; its text stays outside.
    """
    named = _named(turns, conv_id, turn, role, text)
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE.decode()))
    fault = F.when(trimmed == "", BLANK).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    ordered = _in_order(named, F.lit(0).alias("kind"), F.col("turn"), F.left("role", F.lit(1)).alias("role"), F.col("digest"), fault.alias("fault"))
    counts = ["gaps", BLANK, REPEATED, TRUNCATED, "illegal", "cost"]
    schema = T.StructType([named.schema["conv_id"], *(T.StructField(c, T.LongType()) for c in counts), T.StructField("edits", T.StringType())])
    arrow = to_arrow_schema(schema)

    def repair(conversation, initials: list, numbers: list) -> dict:
        faults = [f for _, f in initials]
        illegal = sum(a + b not in LEGAL_PAIRS for (a, _), (b, _) in zip(initials, initials[1:]))
        gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
        cost, letters = cheapest_edits(initials)
        return dict(zip(arrow.names, (conversation, gaps, *map(faults.count, (BLANK, REPEATED, TRUNCATED)), illegal, cost, letters)))

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, initials, numbers, seen, done = None, [], [], set(), []
        for conversation, _, number, initial, digest, fault in _runs(batches):
            if conversation != current:
                if initials:
                    done.append(repair(current, initials, numbers))
                if len(done) == 10_000:
                    yield pa.RecordBatch.from_pylist(done, schema=arrow)
                    done = []
                current, initials, numbers, seen = conversation, [], [], set()
            initials.append((initial, REPEATED if fault != BLANK and digest in seen else fault))
            seen.add(digest)
            if number is not None and (not numbers or numbers[-1] != number):
                numbers.append(number)
        if initials:
            done.append(repair(current, initials, numbers))
        yield pa.RecordBatch.from_pylist(done, schema=arrow)

    return ordered.mapInArrow(repairs, schema)


def repaired_turns(
    turns: DataFrame, repairs: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position (from 0), role and text.

    repairs comes from conversation_repairs over the same turns. Turns stream through the tasks, and each partition holds whole
    conversations in order.
    """
    named = _named(turns, conv_id, turn, role, text).withColumn("kind", F.lit(1))
    letters = repairs.select("conv_id", F.lit(0).alias("kind"), F.col("edits").alias("text"))
    both = named.unionByName(letters, allowMissingColumns=True)
    ordered = _in_order(both, *map(F.col, ("kind", "turn", "role", "digest", "text")))
    schema = T.StructType([named.schema["conv_id"], T.StructField("position", T.LongType()), *(T.StructField(c, T.StringType()) for c in ("role", "text"))])
    arrow = to_arrow_schema(schema)

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, kind, _, role, _, text in rows:
            if kind == 0:
                letters, at, position, ends_with = text, 0, 0, _START
            else:
                letter, at = letters[at], at + 1
                if letter != DELETE:
                    if letter == KEEP and ends_with == _START and role[:1] == "s":
                        ends_with = _SYSTEM
                    else:
                        due, ends_with = _NEXT[ends_with]
                        role = role if letter == KEEP else due
                    yield conversation, position, role, text
                    position += 1
            while letters[at : at + 1] == INSERT:
                at += 1
                due, ends_with = _NEXT[ends_with]
                yield conversation, position, due, ""
                position += 1

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for row in edited(_runs(batches)):
            part.append(row)
            size += len(row[3]) + 100
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in part], schema=arrow)
                part, size = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in part], schema=arrow)

    return ordered.mapInArrow(apply, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conversation_repairs for every conv_id of conversations, with sha256, the digest of the repaired conversation.

    The digest is of its turns as lines of role, colon and text. A conversation without turns has no faults, costs
    nothing and has the digest of the empty string.
    """
    repairs = materialize(conversation_repairs(turns))
    repaired = repaired_turns(turns, repairs)
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conversation, position, role, text in _runs(batches):
            if position == 0:
                done.append([conversation, hashlib.sha256()])
            done[-1][1].update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if position == 0 and len(done) > 10_000:
                yield hexed(done[:-1])
                done = done[-1:]
        yield hexed(done)

    def hexed(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(arrow.names, (c, h.hexdigest()))) for c, h in done], schema=arrow)

    every = conversations.select("conv_id").filter("conv_id is not null").distinct()
    found = every.join(repairs, "conv_id", "left").join(repaired.mapInArrow(digests, schema), "conv_id", "left")
    return found.na.fill(0).na.fill("", ["edits"]).na.fill(hashlib.sha256().hexdigest(), ["sha256"])
