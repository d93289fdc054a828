"""Removal of long byte strings that occur more than once in a corpus.

The full suffix array of a corpus holds one suffix for every byte. Here it is built over the few
suffixes that can matter, without losing a match:

1. In every window of ``length`` bytes one position, its *anchor*, is chosen by the smallest hash
   of a short gram, so equal windows have equal anchors. An anchor whose surroundings (all windows
   that chose it) occur again whole is settled at once; one whose gram occurs nowhere else is
   unique. Both are found by counting, one row per anchor.
2. The windows of the remaining anchors are judged the same way in blocks of neighbours: by the
   string that all of a block share and by the one that they cover together.
3. The windows of the remaining blocks, at the edges of repeated passages, are the suffixes to sort. Each is keyed by its leading bytes and a fingerprint of the whole window. Sampled splitters
   range-partition them by those keys, and every bucket is sorted and compared with its
   neighbours. Equal keys never straddle a splitter. Each task first reduces its suffixes to one
   row per key, so a passage that is everywhere does not fill a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.shingles import mix, power_tables, text_bytes
from fleetstream.session import Scratch

LENGTH = 400
GRAM = 24
# Windows looked at together before they are looked at one by one.
BLOCK = 16
RUN_COLUMNS = ["row_key", "first", "last", "anchor", "gram", "run"]
RUN_SCHEMA = "row_key long, first long, last long, anchor long, gram long, run long"
_ODD = 0xC2B2AE3D27D4EB4F
# An anchor is compared by the upper bits of its gram's hash; the lower ones hold its position.
_PLACE_BITS = 24
_BYTES = np.random.default_rng(23).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Text:
    """A text of which the hash of any substring can be read."""

    def __init__(self, text: np.ndarray):
        self.text = text
        powers, self.inverses = power_tables(len(text) + 1)
        self.sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[text] * powers[: len(text)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    def leads(self, starts: np.ndarray) -> np.ndarray:
        """The first eight bytes at each start, as integers in the order of the bytes."""
        value = np.zeros(len(starts), dtype=np.uint64)
        for k in range(8):
            value = (value << np.uint64(8)) | self.text[starts + k]
        return (value ^ np.uint64(1 << 63)).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, from running minima of fixed blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _anchor_runs(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first and last window start, anchor, gram hash, hash of the whole run."""
    own = _Text(text)
    places = np.arange(len(text) - GRAM + 1)
    grams = own.hashes(places, places + GRAM)
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    smallest = _sliding_minimum((grams & ~mask) | (places.astype(np.uint64) & mask), length - GRAM + 1)
    first = np.concatenate(([0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1))
    last = np.concatenate((first[1:] - 1, [len(smallest) - 1]))
    offset = ((smallest[first] & mask).astype(np.int64) - first) & int(mask)
    whole = own.hashes(first, last + length)
    return first, last, first + offset, grams[first + offset], mix(whole + offset.astype(np.uint64) * np.uint64(_ODD))


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for low in range(0, batch.num_rows, 500):
                rows, parts = [], []
                for row in range(low, min(low + 500, batch.num_rows)):
                    if offsets[row + 1] - offsets[row] >= length:
                        parts.append(_anchor_runs(data[offsets[row] : offsets[row + 1]], length))
                        rows.append(np.full(len(parts[-1][0]), row))
                if parts:
                    first, last, anchor, gram, run_ = (np.concatenate(c) for c in zip(*parts))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(first), pa.array(last), pa.array(anchor),
                         pa.array(gram.view(np.int64)), pa.array(run_.view(np.int64))],
                        RUN_COLUMNS,
                    )

    return run


def _blocks(length: int):
    """The open runs of each text in blocks of windows, aligned to the anchor.

    A block's ``gram`` is the string that all its windows share, its ``run`` the one that they cover.
    Where the text ends inside a block, it is given a run of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for row, runs in enumerate(batch.column(2).to_pylist()):
                own = _Text(data[offsets[row] : offsets[row + 1]])
                first, last, anchor = (np.array([r[c] for r in runs]) for c in ("first", "last", "anchor"))
                low = (first - anchor) // BLOCK
                n = (last - anchor) // BLOCK - low + 1
                block = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
                first, last, anchor = (np.repeat(c, n) for c in (first, last, anchor))
                start = anchor + block * BLOCK
                place = block.astype(np.uint64) * np.uint64(_ODD)
                shared = mix(own.hashes(start + BLOCK - 1, start + length) + place)
                inside = (start >= 0) & (start + BLOCK - 1 + length <= len(own.text))
                whole = mix((start.astype(np.uint64) + place) ^ np.uint64(batch.column(0)[row].as_py() % (1 << 64)))
                whole[inside] = mix(own.hashes(start[inside], start[inside] + BLOCK - 1 + length) + place[inside])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(start), row))), pa.array(np.maximum(first, start)),
                     pa.array(np.minimum(last, start + BLOCK - 1)), pa.array(anchor), pa.array(shared.view(np.int64)), pa.array(whole.view(np.int64))],
                    RUN_COLUMNS,
                )

    return run


def _suffixes(length: int):
    """The windows of each text's open blocks: leading bytes, fingerprint, row and start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for row, runs in enumerate(batch.column(2).to_pylist()):
                own = _Text(data[offsets[row] : offsets[row + 1]])
                starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.leads(starts)), pa.array(own.hashes(starts, starts + length).view(np.int64)),
                     batch.column(0).take(pa.array(np.full(len(starts), row))), pa.array(starts)],
                    ["lead", "fingerprint", "row_key", "start"],
                )

    return run


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key of each batch, with how often it occurs."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["lead", "fingerprint"]).aggregate([([], "count_all")])
        yield from counts.select(["lead", "fingerprint", "count_all"]).rename_columns(["lead", "fingerprint", "n"]).to_batches()


def _repeated_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys that occur more than once, from rows in the order of their keys."""
    held = None  # the last key of the batch before and its count
    for batch in batches:
        if not batch.num_rows:
            continue
        lead, finger, n = (np.asarray(c) for c in batch.columns)
        if held is not None:
            lead, finger, n = (np.concatenate(([h], c)) for h, c in zip(held, (lead, finger, n)))
        new = np.flatnonzero(np.concatenate(([True], (lead[1:] != lead[:-1]) | (finger[1:] != finger[:-1]))))
        totals = np.add.reduceat(n, new)
        held = lead[new[-1]], finger[new[-1]], totals[-1]
        found = new[:-1][totals[:-1] > 1]
        yield pa.RecordBatch.from_arrays([pa.array(lead[found]), pa.array(finger[found])], ["lead", "fingerprint"])
    if held is not None and held[2] > 1:
        yield pa.RecordBatch.from_arrays([pa.array([held[0]], pa.int64()), pa.array([held[1]], pa.int64())], ["lead", "fingerprint"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        spans, kept = [], []
        for row, covered in enumerate(batch.column(2).to_pylist()):
            text = data[offsets[row] : offsets[row + 1]]
            edges = np.zeros(len(text) + 1, dtype=np.int32)
            for c in covered or ():
                edges[c["start"]] += 1
                edges[c["end"]] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
            spans.append([{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)])
            kept.append(text[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "spans", "kept"],
        )


def remove_repeated_spans(
    docs: DataFrame, scratch: Scratch, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, ``spans`` removed and the bytes ``kept``.

    A byte goes if a string of ``length`` bytes that covers it also starts at another place of the
    corpus, the same document included; overlapping occurrences count. Every string is judged on
    the texts as given, and no match crosses documents. A null text is empty. Repeated rows repeat
    each other's strings. Ids may be null or repeated; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(F.col(id_col), text).alias("row_key"), text.alias("text"), F.col(id_col).alias("id"))
    rows = texts.select("row_key", "text")
    runs = scratch.store(rows.mapInArrow(_anchors(length), RUN_SCHEMA), "runs")
    settled_runs, open_runs = _judged(runs, scratch, "met-runs", length)
    scratch.drop("runs")
    blocks = scratch.store(_with_runs(rows, open_runs).mapInArrow(_blocks(length), RUN_SCHEMA), "blocks")
    settled_blocks, open_blocks = _judged(blocks, scratch, "met-blocks", length)
    scratch.drop("blocks")
    suffixes = scratch.store(
        _with_runs(rows, open_blocks).mapInArrow(_suffixes(length), "lead long, fingerprint long, row_key long, start long"), "suffixes"
    )
    keys = suffixes.select("lead", "fingerprint").mapInArrow(_reduced, "lead long, fingerprint long, n long")
    repeated = (
        keys.repartitionByRange("lead", "fingerprint").sortWithinPartitions("lead", "fingerprint")
        .mapInArrow(_repeated_neighbours, "lead long, fingerprint long")
    )
    windows = suffixes.join(repeated, ["lead", "fingerprint"]).select("row_key", "start", (F.col("start") + length).alias("end"))
    covered = scratch.store(
        windows.union(settled_runs).union(settled_blocks).groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("covered")), "covered"
    )
    scratch.drop("met-runs", "met-blocks", "suffixes")
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        texts.join(covered.hint("shuffle_hash"), "row_key", "left").select("id", "text", "covered")
        .mapInArrow(_cut, f"id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
        .withColumnRenamed("id", id_col)
    )


def _judged(runs: DataFrame, scratch: Scratch, name: str, length: int) -> tuple[DataFrame, DataFrame]:
    """The spans that whole repeated runs cover, and the runs whose windows must be looked at closer.

    Those are the runs that differ from others with the same gram. Of equal ones, which are settled
    already, one takes part, so that the others' windows find it.
    """
    kinds = runs.groupBy("gram", "run").agg(F.count("*").alias("copies"), F.min("row_key").alias("low"))
    variants = kinds.groupBy("gram").agg((F.count("*") > 1).alias("open"))
    kinds = kinds.join(variants, "gram").filter("copies > 1 or open").select("gram", "run", (F.col("copies") > 1).alias("settled"), "low", "open")
    met = scratch.store(runs.join(kinds, ["gram", "run"]).select("row_key", "first", "last", "anchor", "settled", "low", "open"), name)
    spans = met.filter("settled").select("row_key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    return spans, met.filter("open and (not settled or row_key = low)")


def _with_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts that have any of ``runs``, each with a list of its own."""
    own = runs.groupBy("row_key").agg(F.collect_set(F.struct("first", "last", "anchor")).alias("runs"))
    return rows.join(own.hint("shuffle_hash"), "row_key").select("row_key", "text", "runs")
