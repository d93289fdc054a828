"""Packing tokens into sequences that all hold the same mixture of sources.

Every source is a queue of documents. In each round a queue earns its share of one sequence and
serves tokens while it can pay for them, in grains of a fixed size; what it could not spend is
carried into the next round (deficit round-robin). The served tokens, one after the other, are
cut into sequences, so every sequence holds the sources in their target proportions.

No task walks along a queue. What a queue has earned after a round and what it has served before a
document are both known from running sums, so the round in which each grain is served follows from
arithmetic, and deficits carry across sequences and partitions by themselves.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.shingles import blocks, text_bytes
from fleetstream.llm.tokens import TEXT_BLOCK, word_tokenizer
from fleetstream.operators.ordered import running_before
from fleetstream.session import Scratch

LENGTH = 4096
SEPARATOR = 2
# A document is only cut at multiples of so many tokens, but for the cuts between sequences.
GRAIN = 64
# Earnings are counted in this part of a token.
UNIT = 1024
# Documents of one queue that are added up by one task, as a power of two.
RUN_BITS = 11


def _encode(tokenizer_path: str, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for low, high in blocks(offsets, TEXT_BLOCK):
                texts = [data[offsets[row] : offsets[row + 1]].tobytes() for row in range(low, high)]
                found = list(tokenizer.encode(texts, separator))
                # Ids below 65,536 are stored in two bytes each, which halves what is written and shuffled.
                ids = [(own if own.max() >> 16 else own.astype(np.uint16)).tobytes() for own in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low),
                     pa.array([len(own) for own in found], pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "source", "n", "ids"],
                )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal each document's ids to its pieces, which follow each other from its first id to its last."""
    for batch in batches:
        counts, ids, pieces = (batch.column(k) for k in (2, 3, 4))
        wide = [np.frombuffer(own, dtype=f"<u{len(own) // n}").astype("<u4") for n, own in zip(counts.to_pylist(), ids.to_pylist())]
        own = pa.array(np.repeat(np.arange(batch.num_rows), pieces.value_lengths().to_numpy()))
        start, length, sequence, offset = pieces.flatten().flatten()
        ends = np.concatenate(([0], np.cumsum(length.to_numpy()) * 4))
        data = pa.py_buffer(np.concatenate(wide) if wide else b"")
        cut = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(ends.astype(np.int64)), data]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(own), batch.column(1).take(own), start, length, cut, counts.take(own), sequence, offset],
            ["id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )


def _queues(lengths: DataFrame, length: int, shares: Mapping[str, float]) -> DataFrame:
    """The queue of every source and what it earns in a round. Sources that do not fill one sequence share a queue."""
    sources = lengths.groupBy("source").agg(F.sum("n").alias("n"))
    named = F.col("source").isin(*shares) if shares else F.lit(False)
    queue = F.when(named | (F.col("n") >= length), F.col("source")).otherwise("")
    sources = sources.select("source", "n", queue.alias("queue"), named.alias("named"))
    rest = sources.filter(~F.col("named")).agg(F.sum("n")).first()[0] or 1
    left = max(0.0, 1 - sum(shares.values()))
    share = F.sum("n") / rest * left
    for name, value in shares.items():
        share = F.when(F.col("queue") == name, value).otherwise(share)
    earned = F.greatest(F.lit(1), F.round(share * length * UNIT)).cast("long")
    queues = sources.groupBy("queue").agg(earned.alias("earned"))
    return sources.join(queues, "queue").select("source", "queue", "earned")


def _sequences(total: int, length: int) -> list[tuple[int, int]]:
    """Where the sequences behind the last full one lie: their lengths are powers of two, so none needs padding."""
    at, left, found = total - total % length, total % length, []
    for bit in reversed(range(left.bit_length())):
        if left >> bit & 1:
            found.append((at, at + (1 << bit)))
            at += 1 << bit
    return found


def _serve(lengths: DataFrame, rows: int, grain: int) -> DataFrame:
    """The tokens [start, end) of each document that its queue serves in a round; ``lengths`` has ``queue`` and ``earned``."""
    bits = max(2, rows.bit_length() - RUN_BITS)
    mixed = F.xxhash64("row")
    fine, coarse = F.shiftright(mixed, 64 - bits), F.shiftright(mixed, 64 - bits // 2)
    queued = running_before(lengths, ["queue"], [mixed, F.col("row")], fine, coarse, {"before": ("sum", F.col("n"))})
    paid = f"((before + least(j * {grain}, n)) * {UNIT} + earned - 1) div earned"
    rounds = F.expr(f"array_distinct(transform(sequence(1L, (n + {grain - 1}) div {grain}), j -> {paid}))")
    served = queued.withColumn("round", F.explode(rounds))
    for name, last in (("start", "round - 1"), ("end", "round")):
        due = f"(({last}) * earned div {UNIT} - before)"
        served = served.withColumn(name, F.expr(f"CASE WHEN {due} >= n THEN n WHEN {due} <= 0 THEN 0L ELSE {due} - {due} % {grain} END"))
    return served.select("row", "queue", "before", "round", "start", "end")


def mix_documents(
    docs: DataFrame, tokenizer_path: str, scratch: Scratch, length: int = LENGTH, shares: Mapping[str, float] | None = None,
    grain: int = GRAIN, separator: int = SEPARATOR, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    Returns ``id_col``, ``source_col``, ``start`` (the document's ids before the piece), ``length``,
    ``ids`` (unsigned little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``.
    Every document ends with ``separator``. ``shares`` sets the part of every sequence that a source
    should fill; the other sources share the rest in proportion to their tokens, as all do without
    it. When a queue runs dry, the others fill its place, so every token is packed exactly once.

    Sequences have ``length`` tokens. What is left at the end is dealt into sequences whose lengths
    are different powers of two. A null or empty text is a separator alone. A null source
    counts as an empty one. Repeated rows are packed as often as they occur; an empty table gives an empty result.
    The tokenizer must ignore case, and no token of it may cross white space or join a letter with a
    full stop or comma.
    """
    kinds = {c: docs.schema[c].dataType.simpleString() for c in (id_col, source_col)}
    tokens = scratch.store(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
        .mapInArrow(_encode(tokenizer_path, separator), f"id {kinds[id_col]}, source {kinds[source_col]}, n long, ids binary")
        .withColumn("row", F.monotonically_increasing_id()),
        "tokens",
    )
    lengths = tokens.select("row", "n", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    total = lengths.agg(F.sum("n").alias("tokens"), F.count("*").alias("rows")).first()
    queued = lengths.join(_queues(lengths, length, shares or {}), "source").select("row", "n", "queue", "earned")
    served = scratch.store(_serve(queued, total["rows"], grain), "served")
    order = [F.col("round"), F.col("queue"), F.col("before")]
    placed = running_before(
        served, [], order, F.shiftright("round", 6), F.shiftright("round", 18), {"at": ("sum", F.col("end") - F.col("start"))}
    )
    # The sequences that a stretch of tokens touches.
    full, rest = (total["tokens"] or 0) // length, _sequences(total["tokens"] or 0, length)
    touched = f"sequence(at div {length}, least((at + end - start - 1) div {length}, {full - 1}L))"
    whole = F.expr(f"transform(IF(at < {full * length}L, {touched}, array()), s -> named_struct('id', s, 'low', s * {length}, 'high', (s + 1) * {length}))")
    ends = "".join(f", named_struct('id', {full + k}L, 'low', {low}L, 'high', {high}L)" for k, (low, high) in enumerate(rest))
    last = F.expr(f"IF(at + end - start > {full * length}L, array({ends[2:]}), array())") if rest else F.array()
    cut = placed.withColumn("s", F.explode(F.concat(whole, last) if rest else whole))
    low, high = F.greatest("at", "s.low"), F.least(F.col("at") + F.col("end") - F.col("start"), F.col("s.high"))
    cut = cut.filter(low < high).select(
        "row", F.col("s.id").alias("sequence_id"), (low - F.col("s.low")).alias("offset"), (low - F.col("at") + F.col("start")).alias("start"), (high - low).alias("length")
    )
    # Stretches of a document that follow each other in a sequence are one piece.
    joined = cut.groupBy("row", "sequence_id", (F.col("offset") - F.col("start")).alias("shift")).agg(F.min("start").alias("start"), F.sum("length").alias("length"))
    piece = F.struct("start", "length", "sequence_id", (F.col("start") + F.col("shift")).alias("offset"))
    pieces = joined.groupBy("row").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    found = tokens.join(pieces, "row").select("id", "source", "n", "ids", "pieces").mapInArrow(
        _cut, f"id {kinds[id_col]}, source {kinds[source_col]}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return found.withColumnsRenamed({"id": id_col, "source": source_col})
