"""Dealing documents into shards of near-equal bytes by a histogram sort.

Documents are ordered by a hash of their text. The splitters between shards are found by
counting: each round sums the exact bytes between evenly spaced probe keys across all
partitions and narrows every splitter's interval to the two probes around its target. Only these
few sums reach the driver. When all splitters meet the tolerance, the documents are exchanged once and
written, each shard to its own folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.session import Scratch

LOW, END = -(1 << 63), 1 << 63
# Each round divides an interval into 2**PROBE_BITS parts.
PROBE_BITS = 10
# Rows numbered by one task when slots are given out.
SLOT_ROWS = 2000


@dataclass
class Splitter:
    """A boundary with ``target`` bytes below it, somewhere in the keys [low, low + 2**bits)."""

    target: float
    below: int = 0
    inside: int = 0
    rows: int = 2
    low: int = LOW
    bits: int = 64
    group: int | None = None  # set when one group of equal texts must itself be split, by row key

    def settled(self, allowed: float, together: float) -> bool:
        error = min(self.target - self.below, self.below + self.inside - self.target)
        whole = self.bits == 0 and (self.group is not None or self.inside <= together)
        return error <= allowed or self.rows < 2 or whole

    def span(self) -> tuple:
        return self.group, self.low, self.bits

    def cut(self) -> tuple[int, int]:
        """The first (group key, row key) above the boundary, at the nearer end of the interval."""
        upper = self.below + self.inside - self.target < self.target - self.below
        edge = self.low + (1 << self.bits) if upper else self.low
        return (edge, LOW) if self.group is None else (self.group, edge)


def _find_splitters(keys: DataFrame, total: int, shards: int, tolerance: float, together: float) -> list[Splitter]:
    splitters = [Splitter(total * i / shards, inside=total) for i in range(1, shards)]
    while open_ := [s for s in splitters if not s.settled(tolerance * total / shards, together * total / shards)]:
        for s in open_:
            if s.group is None and s.bits == 0:
                s.group, s.low, s.bits = s.low, LOW, 64
        spans = list(dict.fromkeys(s.span() for s in open_))
        span = probe = F.lit(None).cast("long")
        for i, (group, low, bits) in enumerate(spans):
            value = F.col("group_key" if group is None else "row_key")
            here = value.between(low, low + (1 << bits) - 1)
            if group is not None:
                here &= F.col("group_key") == group
            shift = max(0, bits - PROBE_BITS)
            span = F.when(here, i).otherwise(span)
            probe = F.when(here, F.shiftright(value, shift) - (low >> shift)).otherwise(probe)
        sums: dict[int, list] = {i: [] for i in range(len(spans))}
        counted = keys.select(span.alias("span"), probe.alias("probe"), "size").filter("span is not null")
        for row in counted.groupBy("span", "probe").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect():
            sums[row["span"]].append((row["probe"], row["bytes"], row["n"]))
        for s in open_:
            held, shift = sorted(sums[spans.index(s.span())]), max(0, s.bits - PROBE_BITS)
            start, low = s.below, s.low
            for place, size, n in held:
                s.below, s.inside, s.rows, s.low, s.bits = start, size, n, low + (place << shift), shift
                start += size
                if start >= s.target:
                    break
    return splitters


def shard_documents(
    docs: DataFrame, scratch: Scratch, shards: int = 8, tolerance: float = 0.001, together: float = 0.01,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write the documents to shards, and return what was written: their own columns, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The table ``shards`` of ``scratch`` has a folder of Parquet files per shard. ``size`` is the text's
    UTF-8 bytes plus one (null counts as empty). Shards differ from an equal
    share of all bytes by ``tolerance`` of it at most, or by one document or group of equal texts. Equal
    texts share a shard unless they fill more than ``together`` of one, in which case a boundary may split them
    by id; repeated rows of one id stay together. ``slot`` numbers the rows of a shard from 0 without gaps. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    size = (F.length(text) + 1).cast("long").alias("size")
    places = {"group_key": F.xxhash64(text), "row_key": F.xxhash64(id_col)}
    keys = scratch.store(docs.select(size, *[key.alias(name) for name, key in places.items()]), "keys")
    found = keys.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    splitters = _find_splitters(keys, found["bytes"] or 0, shards, tolerance, together) if found["rows"] else []
    deal = lambda rows: rows.withColumn("shard", sum((_above(s.cut()) for s in splitters), F.lit(0)).cast("int"))
    columns = [c for c in docs.columns if c not in ("size", "text_crc32", "shard", "slot")]
    numbered = _numbered(deal(docs.withColumns(places)), deal(keys), found["rows"], shards)
    written = scratch.store(numbered.select(*columns, "slot", "shard"), "shards", "shard")
    return written.select(*columns, size, F.crc32(text).alias("text_crc32"), "shard", "slot")


def _above(cut: tuple[int, int]) -> Column:
    """1 for rows at or above a boundary, else 0."""
    group, row = cut
    if group >= END:
        return F.lit(0)
    at = (F.col("group_key") == group) & (F.col("row_key") >= row) if row < END else F.lit(False)
    return ((F.col("group_key") > group) | at).cast("int")


def _numbered(dealt: DataFrame, keys: DataFrame, rows: int, shards: int) -> DataFrame:
    """``dealt`` with gapless slots: rows are numbered within parts of a shard, parts by the counts of their ``keys``."""
    parts = max(1, rows // (shards * SLOT_ROWS))
    part = F.pmod(F.xxhash64("row_key", "group_key"), F.lit(parts))
    dealt = dealt.withColumn("part", part)
    counts = keys.withColumn("part", part).groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "part").orderBy("group_key", "row_key")
    return (
        dealt.withColumn("place", F.row_number().over(order)).join(starts, ["shard", "part"])
        .withColumn("slot", F.col("start") + F.col("place") - 1)
    )
