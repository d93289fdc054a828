"""Packing tokenised documents into sequences of a fixed length.

Documents are tokenised and ended with one separator id; only those longer than a sequence are
cut. Pieces are then packed by a grouping genetic algorithm. A packing's genes are its whole
sequences: a child takes the fullest sequences of one parent, adds those of another parent that
share no piece with them, and places what is left by best fit. Pieces are dealt into instances of
a bounded number, several islands evolve each instance with their own seeds, and between epochs an
island receives the best packing of its neighbour. An island stops once its packing has as few
sequences as the number of tokens allows.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.llm.shingles import blocks, text_bytes
from fleetstream.llm.tokens import TEXT_BLOCK, word_tokenizer
from fleetstream.session import Scratch

LENGTH = 2048
SEPARATOR = 0
# Pieces packed together in one instance; the loss is at most one part-filled sequence for each.
INSTANCE_PIECES = 4000
ISLANDS = 2
EPOCHS = 2
# Evolving one instance on one island takes about a tenth of a second.
ISLANDS_PER_TASK = 16
POPULATION = 4
GENERATIONS = 6

PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"


def _cut(tokenizer_path: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            texts = (
                [data[offsets[row] : offsets[row + 1]].tobytes() for row in range(low, high)] for low, high in blocks(offsets, TEXT_BLOCK)
            )
            for row, ids in enumerate(chain.from_iterable(tokenizer.encode(block, SEPARATOR) for block in texts)):
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start : start + length]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def best_fit(sizes: np.ndarray, items: list[int], room: list[tuple[int, int]], bins: list[list[int]], length: int) -> None:
    """Put each item, largest first, into the open bin it fills best; ``room`` holds (free, bin) in order."""
    for item in sorted(items, key=lambda i: -sizes[i]):
        size = int(sizes[item])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, chosen = room.pop(at)
            bins[chosen].append(item)
        else:
            free, chosen = length, len(bins)
            bins.append([item])
        if free > size:
            insort(room, (free - size, chosen))


def _filled(bins: list[list[int]], sizes: np.ndarray) -> list[int]:
    return [int(sizes[b].sum()) for b in bins]


def _quality(bins: list[list[int]], sizes: np.ndarray, length: int) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones (mean square of the filling)."""
    return len(bins), -float(np.mean((np.array(_filled(bins, sizes)) / length) ** 2)) if bins else 0.0


def _cross(first: list[list[int]], second: list[list[int]], sizes: np.ndarray, length: int, rng: np.random.Generator) -> list[list[int]]:
    """A child with the fullest bins of both parents; displaced items are placed by best fit."""
    taken = np.zeros(len(sizes), dtype=bool)
    child: list[list[int]] = []
    for parent, share in ((first, rng.uniform(0.5, 0.95)), (second, 1.0)):
        full = _filled(parent, sizes)
        order = np.argsort([-f for f in full], kind="stable")
        for k in order[: max(1, int(len(order) * share))]:
            bin_ = parent[k]
            if full[k] >= 0.97 * length and not taken[bin_].any():
                taken[bin_] = True
                child.append(list(bin_))
    room = sorted((length - f, k) for k, f in enumerate(_filled(child, sizes)) if f < length)
    rest = np.flatnonzero(~taken)
    rng.shuffle(rest)
    best_fit(sizes, rest.tolist(), room, child, length)
    return child


def evolve(sizes: np.ndarray, length: int, seed: int, start: list[list[list[int]]]) -> list[list[int]]:
    """The best packing an island finds for one instance, from the packings it starts with."""
    rng = np.random.default_rng(seed)
    fewest = -(-int(sizes.sum()) // length)
    population = list(start)
    while len(population) < POPULATION:
        bins: list[list[int]] = []
        items = np.arange(len(sizes))
        if population:  # other starts open with a random part of the pieces
            first = rng.permutation(len(sizes))[: len(sizes) // 4]
            room: list[tuple[int, int]] = []
            best_fit(sizes, first.tolist(), room, bins, length)
            items = np.setdiff1d(items, first)
        else:
            room = []
        best_fit(sizes, items.tolist(), room, bins, length)
        population.append(bins)
        if len(bins) == fewest:
            return bins
    for _ in range(GENERATIONS):
        population.sort(key=lambda p: _quality(p, sizes, length))
        if len(population[0]) == fewest:
            break
        a, b = rng.choice(len(population) - 1, size=2, replace=False)
        population[-1] = _cross(population[min(a, b)], population[max(a, b)], sizes, length, rng)
    return min(population, key=lambda p: _quality(p, sizes, length))


def _island(length: int, epoch: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        instance, island = int(key[0]), int(key[1])
        sizes = np.array(rows["sizes"].iloc[0], dtype=np.int64)
        start = []
        for column in ("own", "guest"):
            bin_of = rows[column].iloc[0]
            if bin_of is not None:
                order = np.argsort(bin_of, kind="stable")
                start.append([part.tolist() for part in np.split(order, np.flatnonzero(np.diff(np.asarray(bin_of)[order])) + 1)])
        bins = evolve(sizes, length, instance * 1009 + island * 31 + epoch, start)
        bin_of = np.zeros(len(sizes), dtype=np.int64)
        for k, items in enumerate(bins):
            bin_of[items] = k
        return pd.DataFrame({"instance": [instance], "island": [island], "bins": [len(bins)], "bin_of": [bin_of]})

    return run


def pack_documents(
    docs: DataFrame, tokenizer_path: str, scratch: Scratch, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document and its place in a sequence.

    Returns ``id_col``, ``piece``, ``start`` (the document's ids before the piece), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. A null or empty text is a piece with the
    separator alone. Repeated rows are packed as often as they occur; an empty table gives an
    empty result. The tokenizer must ignore case, and no token of it may cross white space or join a
    letter with a full stop or comma.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = scratch.store(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_cut(tokenizer_path, length), f"id {kind}, {PIECE_SCHEMA}")
        .withColumn("row", F.monotonically_increasing_id()),
        "pieces",
    )
    # A full piece is a sequence of its own. The others are dealt evenly into instances.
    part = pieces.filter(F.col("length") < length).select("row", "length")
    instances = max(1, -(-part.count() // INSTANCE_PIECES))
    dealt = part.withColumn("instance", F.pmod(F.xxhash64("row"), F.lit(instances)))
    held = F.sort_array(F.collect_list(F.struct("length", "row")))
    problems = scratch.store(
        dealt.groupBy("instance").agg(held.alias("held")).select("instance", F.col("held.length").alias("sizes"), F.col("held.row").alias("rows")),
        "problems",
    )
    none = F.lit(None).cast("array<long>")
    islands = problems.select("instance", "sizes", F.explode(F.array([F.lit(i) for i in range(ISLANDS)])).alias("island"))
    # The rows are small and the work on them is not, so their number decides on the tasks, not their bytes.
    tasks = -(-instances * ISLANDS // ISLANDS_PER_TASK)
    found = None
    for epoch in range(EPOCHS):
        if found is None:
            ready = islands.withColumns({"own": none, "guest": none})
        else:
            own = found.select("instance", "island", F.col("bin_of").alias("own"))
            guest = found.select("instance", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("bin_of").alias("guest"))
            ready = islands.join(own, ["instance", "island"]).join(guest, ["instance", "island"])
        found = scratch.store(
            ready.repartition(tasks, "instance", "island").groupBy("instance", "island").applyInPandas(_island(length, epoch), "instance long, island int, bins long, bin_of array<long>"),
            f"epoch-{epoch}",
        )
    best = found.groupBy("instance").agg(F.min_by("bin_of", F.struct("bins", "island")).alias("bin_of"))
    placed = (
        problems.join(best, "instance")
        .select("instance", F.explode(F.arrays_zip("rows", "bin_of")).alias("p"))
        .select(F.col("p.rows").alias("row"), (F.col("p.bin_of") * instances + F.col("instance")).alias("bin"))
    )
    before = Window.partitionBy("bin").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        pieces.join(placed, "row")
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .withColumn("sequence_id", F.col("bin") * 2)
    )
    alone = pieces.filter(F.col("length") == length).withColumns({"offset": F.lit(0).cast("long"), "sequence_id": F.col("row") * 2 + 1})
    columns = [F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return shared.select(*columns).union(alone.select(*columns))
