"""Repair of damaged conversations by weighted interval parsing.

Messages should follow a pattern of roles: perhaps one system message, then turns of user and
assistant. A repair keeps, renames or deletes each message and may insert empty ones; every edit has
a cost, and the cheapest repair that gives the pattern wins.

The pattern's grammar is in Chomsky normal form: its symbols are pairs (before, after) of what the
last message was, with a rule (p, r) -> (p, q) (q, r) for every p, q and r. A span of messages has
one cell per symbol, which holds the least cost and, at equal cost, the first string of edits in
ASCII order. Cells of single messages are closed under insertion; longer spans are combined
bottom-up by length. In this grammar every way to split a span gives the same minimum, so one split
is enough, and a long conversation is parsed in segments by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.session import Scratch

# What the last message was: nothing yet, system, user or assistant; and what may follow it.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
COMPLETE = (START, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}
SPACES = " \t\n\x0b\x0c\r"
# Messages parsed by one task before segments are combined, as a power of two.
SEGMENT_BITS = 10

Cell = tuple[int, str]
Cells = dict[tuple[int, int], Cell]


@dataclass(frozen=True)
class Costs:
    """``truncated`` is added for a message that stays although it breaks off. An insertion must cost something."""

    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def combine(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans as one."""
    found: Cells = {}
    for (p, q), (cost, edits) in left.items():
        for r in range(4):
            if (q, r) in right:
                cell = cost + right[q, r][0], edits + right[q, r][1]
                if (p, r) not in found or cell < found[p, r]:
                    found[p, r] = cell
    return found


def span(cells: list[Cells]) -> Cells:
    """Combine neighbours until one span is left."""
    while len(cells) > 1:
        cells = [combine(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(maxsize=64)
def _inserted(costs: Costs) -> Cells:
    """The cells of no message at all: every chain of insertions."""
    one = {(p, r): (costs.insert, "I") for role in "ua" for p, r in FOLLOWS[role].items()}
    none = {(p, p): (0, "") for p in range(4)}
    return span([{**one, **none}] * 4)


def edits_of(symbol: str, before: int, costs: Costs) -> Iterator[tuple[str, int, int]]:
    """The edits (letter, cost, what the last message is then) that one message allows.

    A message is ``x`` if it must go, else its role's initial, upper-case if it breaks off.
    """
    yield "D", costs.delete, before
    if symbol != "x":
        extra = costs.truncated * symbol.isupper()
        after = FOLLOWS.get(symbol.lower(), {}).get(before)
        if after is not None:
            yield "K", costs.keep + extra, after
        for role in "ua":
            if before in FOLLOWS[role]:
                yield "R", costs.rerole + extra, FOLLOWS[role][before]


@lru_cache(maxsize=1 << 14)
def parse(symbols: str, costs: Costs) -> Cells:
    """The cells of a row of messages."""
    closure = _inserted(costs)
    singles = {}
    for symbol in set(symbols):
        own: Cells = {}
        for p in range(4):
            for edit, cost, r in edits_of(symbol, p, costs):
                own[p, r] = min(own.get((p, r), (cost, edit)), (cost, edit))
        singles[symbol] = combine(combine(closure, own), closure)
    return span([singles[symbol] for symbol in symbols])


def _parse_segments(costs: Costs):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        for batch in batches:
            cells = [
                [{"before": p, "after": r, "cost": cost, "edits": edits} for (p, r), (cost, edits) in parse(symbols, costs).items()]
                for symbols in batch.column(2).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, kind)], ["id", "first", "symbols", "cells"])

    return run


def _applied(symbols: str, edits: Iterator[str], state: int, costs: Costs, last: bool) -> tuple[list[dict], int]:
    """The edits of one segment with their roles and costs; insertions after its last message belong to the next segment."""
    found, at = [], 0
    while at < len(symbols) or last:
        edit = next(edits, None)
        if edit is None:
            break
        if edit == "I":
            state = ASSISTANT if state == USER else USER
            found.append({"at": None, "edit": edit, "role": NAMES[state], "cost": costs.insert})
            continue
        cost, state = next((c, r) for e, c, r in edits_of(symbols[at], state, costs) if e == edit)
        found.append({"at": at, "edit": edit, "role": NAMES[state] if edit == "R" else None, "cost": cost})
        at += 1
    return found, state


def _choose(costs: Costs):
    """The best repair of each conversation, dealt back to its segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("at", pa.int32()), ("edit", pa.string()), ("role", pa.string()), ("cost", pa.int64())]))
        for batch in batches:
            firsts, places, lists = [], [], []
            for segments in batch.column(0).to_pylist():
                whole = span([{(c["before"], c["after"]): (c["cost"], c["edits"]) for c in s["cells"]} for s in segments])
                edits = iter(min(whole[START, end] for end in COMPLETE if (START, end) in whole)[1])
                state = place = 0
                for s in segments:
                    found, state = _applied(s["symbols"], edits, state, costs, s is segments[-1])
                    firsts.append(s["first"])
                    places.append(place)
                    lists.append(found)
                    place += len(found)
            yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(places, pa.int64()), pa.array(lists, kind)], ["first", "place", "edits"])

    return run


def _in_order(messages: DataFrame) -> DataFrame:
    """The messages with their faults, numbered in the order of conversation and turn."""
    key = ["id", "turn", "role", "text"]
    counted = messages.groupBy(*key).agg(F.count("*").cast("int").alias("n"))
    earliest = counted.groupBy("id", "role", "text").agg(F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first"))
    earliest = earliest.select(*[F.col("first.turn" if c == "turn" else c).alias(f"_{c}") for c in key])
    same = [counted[c].eqNullSafe(earliest[f"_{c}"]) for c in key]
    # Only the first of equal messages finds itself among the earliest ones.
    rows = counted.join(earliest, same, "left").withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
    body = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(body == "", "blank").when(F.col("_role").isNull() | (F.col("copy") > 1), "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    order = ["id", "turn", F.left("role", F.lit(64)), F.left("text", F.lit(64)), F.xxhash64("role", "text"), "copy"]
    rows = rows.withColumn("fault", fault).withColumn("symbol", symbol).repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.select(*key, "fault", "symbol", F.monotonically_increasing_id().alias("number"))


def repair_conversations(messages: DataFrame, scratch: Scratch, costs: Costs = Costs(), id_col: str = "conv_id") -> DataFrame:
    """The cheapest repair of each conversation, one row per edit.

    ``messages`` has ``id_col``, ``turn``, ``role`` and ``text``. Returns ``id_col``, ``place`` (of the
    edit, from 0), ``edit`` (``K``eep, ``R``erole, ``D``elete, ``I``nsert), ``cost``, ``turn``,
    ``role`` (as repaired), ``text``, ``was`` (the role before; null for an inserted message) and
    ``fault``: the first that holds of ``blank`` (nothing but white space), ``duplicate`` (role and text
    were there before) and ``truncated`` (the last character ends no sentence). Blank and duplicate
    messages are always deleted.

    Messages are taken by turn, those without one first; equal turns by role and text. Null roles and
    texts count as empty, a null id is a conversation of its own. An empty table gives an empty result.
    """
    rows = messages.select(
        F.col(id_col).alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    numbered = scratch.store(_in_order(rows), "messages")
    held = F.sort_array(F.collect_list(F.struct("number", "turn", "role", "text", "fault", "symbol")))
    segments = scratch.store(
        numbered.groupBy("id", F.shiftright("number", SEGMENT_BITS).alias("part")).agg(held.alias("held"))
        .select("id", F.col("held")[0]["number"].alias("first"), "held"),
        "segments",
    )
    symbols = segments.select("id", "first", F.array_join("held.symbol", "").alias("symbols"))
    kind = messages.schema[id_col].dataType.simpleString()
    cells = "array<struct<before:int,after:int,cost:long,edits:string>>"
    parsed = symbols.mapInArrow(_parse_segments(costs), f"id {kind}, first long, symbols string, cells {cells}")
    chosen = (
        parsed.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "symbols", "cells"))).alias("segments")).select("segments")
        .mapInArrow(_choose(costs), "first long, place long, edits array<struct<at:int,edit:string,role:string,cost:long>>")
    )
    edits = segments.join(chosen, "first").select("id", "held", "place", F.posexplode("edits").alias("i", "e"))
    old = F.get("held", F.col("e.at"))
    return edits.select(
        F.col("id").alias(id_col), (F.col("place") + F.col("i")).alias("place"), "e.edit", "e.cost", old["turn"].alias("turn"),
        F.coalesce("e.role", old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"), old["role"].alias("was"), old["fault"].alias("fault"),
    )


def summarise(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per repaired conversation: its faults, the repair's cost and edits, and a hash of the repaired messages.

    ``gaps`` counts the turns missing between the first and the last, ``illegal`` the neighbouring
    messages whose roles may not follow each other.
    """
    whole = F.sort_array(F.collect_list(F.struct("place", "edit", "role", "text", "was", "turn")))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    found = edits.groupBy(id_col).agg(whole.alias("whole"), F.sum("cost").alias("cost"), *map(count, ("blank", "duplicate", "truncated")))
    turns = F.array_distinct(F.filter("whole.turn", lambda t: t.isNotNull()))
    gaps = F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns), F.lit(0))
    before = F.transform(F.filter("whole.was", lambda w: w.isNotNull()), lambda w: F.left(w, F.lit(1)))
    pairs = F.zip_with(F.slice("before", F.lit(1), F.size("before") - 1), F.slice("before", F.lit(2), F.size("before")), lambda a, b: F.concat(a, b))
    kept = F.transform(F.filter("whole", lambda e: e["edit"] != "D"), lambda e: F.concat(e["role"], F.lit(":"), e["text"]))
    return found.withColumn("before", before).select(
        id_col, gaps.cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"), "cost",
        F.array_join("whole.edit", "").alias("audit"), F.sha2(F.array_join(kept, "\n").cast("binary"), 256).alias("repaired_sha256"),
    )
