"""Stretches of text in which the same words come round again and again.

A run is a stretch of words with a period: words a period apart are equal, and no neighbouring word
prolongs it. Runs of at least ``REPEATS`` periods are found in two steps:

1. *Harmonic grid*: a run with period ``p`` covers a multiple of ``3p`` and the word ``p`` after it. For
   every period, only those grid points are looked at: n/3 + n/6 + n/9 + ... in all.
2. *Longest common extensions*: how far the words at a grid point and a period later agree, forwards
   and backwards. Only the suffixes at a difference cover are sorted: for any two places there is a
   small shift that puts both on the cover. A few words are compared up to there; the rest of the
   extension is the smallest common prefix between two ranks, read from a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.shingles import blocks, text_bytes

REPEATS = 4
SHORTEST = 6
# Every residue modulo ``CYCLE`` is the difference of two members of ``COVER``.
CYCLE = 13
COVER = np.array([0, 1, 3, 9])
# Grid points looked at together.
POINTS = 1 << 20

_on_cover = np.isin(np.arange(CYCLE), COVER)
# The smallest shift that puts places with residues (i, j) on the cover.
_SHIFT = np.array([[next(k for k in range(CYCLE) if _on_cover[(i + k) % CYCLE] and _on_cover[(j + k) % CYCLE]) for j in range(CYCLE)] for i in range(CYCLE)])


class Extensions:
    """How many words from any two places of a sequence on are equal."""

    def __init__(self, words: np.ndarray):
        """``words`` are numbers from 0 on."""
        n = self.n = len(words)
        self.words = np.concatenate((words, np.full(2 * CYCLE, -1)))
        places = np.flatnonzero(_on_cover[np.arange(n) % CYCLE])
        sample = np.full(n + 1, -1)
        sample[places] = np.arange(len(places))
        # Rank the sampled suffixes by their first words, then by twice as many each time.
        bits = int(words.max(initial=0) + 2).bit_length()
        keys = []
        for low in range(0, CYCLE, 63 // bits):
            key = np.zeros(len(places), dtype=np.int64)
            for k in range(low, min(CYCLE, low + 63 // bits)):
                key = (key << bits) | (self.words[places + k] + 1)
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(places), dtype=bool)
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        rank = np.empty(len(places), dtype=np.int64)
        rank[order] = np.cumsum(new)
        levels = [rank]
        while len(places) and levels[-1].max() < len(places) - 1:
            ahead = np.minimum(places + (CYCLE << (len(levels) - 1)), n)
            behind = np.where(sample[ahead] < 0, 0, levels[-1][sample[ahead]] + 1)
            _, rank = np.unique(levels[-1] * (len(places) + 1) + behind, return_inverse=True)
            levels.append(rank)
        order = np.argsort(levels[-1])
        self.rank = np.zeros(n + 1, dtype=np.int64)
        self.rank[places] = levels[-1]
        # Common prefixes of neighbouring ranks, from the widest equal ranks down to single words.
        a, b = places[order[:-1]], places[order[1:]]
        start = a.copy()
        for level in reversed(range(len(levels))):
            inside = (sample[np.minimum(a, n)] >= 0) & (sample[np.minimum(b, n)] >= 0)
            same = inside & (levels[level][sample[np.minimum(a, n)]] == levels[level][sample[np.minimum(b, n)]])
            a, b = a + same * (CYCLE << level), b + same * (CYCLE << level)
        self.table = [a + self._direct(a, b, np.full(len(a), CYCLE)) - start]
        while len(self.table[-1]) > 1 << (len(self.table) - 1):
            half = 1 << (len(self.table) - 1)
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def _direct(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on, compared one by one up to ``most``."""
        found, open_ = np.zeros(len(i), dtype=np.int64), np.arange(len(i))
        for k in range(CYCLE):
            open_ = open_[most[open_] > k]
            open_ = open_[self.words[np.minimum(i[open_] + k, len(self.words) - 1)] == self.words[np.minimum(j[open_] + k, len(self.words) - 1)]]
            if not len(open_):
                break
            found[open_] = k + 1
        return found

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The extension for each pair of different places."""
        shift = _SHIFT[i % CYCLE, j % CYCLE]
        found = self._direct(i, j, shift)
        far = np.flatnonzero((found == shift) & (np.maximum(i, j) + shift < self.n))
        if len(far):
            a, b = self.rank[i[far] + shift[far]], self.rank[j[far] + shift[far]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp(high - low)[1] - 1
            flat = np.concatenate(self.table)
            starts = np.concatenate(([0], np.cumsum([len(t) for t in self.table])))[level]
            found[far] += np.minimum(flat[starts + low], flat[starts + high - (1 << level)])
        return found


def _grid(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points and their periods, for texts that lie end to end, the longest first."""
    ends = np.cumsum(lengths)
    periods = np.arange(1, lengths.max(initial=0) // REPEATS + 1)
    # The texts long enough for a period come first, so its grid ends with the last of them.
    fit = ends[np.searchsorted(-lengths, -REPEATS * periods, side="right") - 1]
    step = (REPEATS - 1) * periods
    counts = -(-fit // step)
    before = np.concatenate(([0], np.cumsum(counts)))
    low = 0
    while low < len(periods):
        high = max(low + 1, int(np.searchsorted(before, before[low] + POINTS, side="right")) - 1)
        period = np.repeat(periods[low:high], counts[low:high])
        turn = np.arange(before[high] - before[low]) - np.repeat(before[low:high] - before[low], counts[low:high])
        yield turn * (REPEATS - 1) * period, period
        low = high


def _agree(words: np.ndarray, i: np.ndarray, p: np.ndarray, steps: tuple[int, ...]) -> np.ndarray:
    """Whether the words at each step from ``i`` equal those a period later."""
    same = np.ones(len(i), dtype=bool)
    for k in steps:
        a = i + k
        same &= (a >= 0) & (a + p < len(words)) & (words[np.clip(a, 0, len(words) - 1)] == words[np.clip(a + p, 0, len(words) - 1)])
    return same


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs as rows (start, length, smallest period), in order.

    ``words`` are the numbers of the words of several texts, the longest first, each text ending with
    a number of its own that is nowhere else; ``lengths`` count those too.
    """
    points, periods = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for i, p in _grid(lengths):
        i, p = i[_agree(words, i, p, (0,))], p[_agree(words, i, p, (0,))]
        # A run reaches at least three words to one side of its grid point.
        near = _agree(words, i, p, (1, 2)) | _agree(words, i, p, (-1, -2, -3))
        points.append(i[near])
        periods.append(p[near])
    i, p = np.concatenate(points), np.concatenate(periods)
    if not len(i):
        return np.zeros((0, 3), dtype=np.int64)
    ahead = Extensions(words)(i, i + p)
    n = len(words)
    behind = Extensions(words[::-1])(n - i, n - i - p)
    start, length = i - behind, p + behind + ahead
    long = length >= np.maximum(SHORTEST, REPEATS * p)
    found = np.stack((start[long], length[long], p[long]), axis=1)
    found = found[np.lexsort(found.T[::-1])]
    # A run is found at several points and also with the multiples of its period.
    first = np.ones(len(found), dtype=bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[first]


def _texts(texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Each text's number of words, its runs and what is left once every run stands there with one period only."""
    split = [text.split() for text in texts]
    order = sorted(range(len(split)), key=lambda row: -len(split[row]))
    known: dict[bytes, int] = {}
    numbers = []
    for row in order:
        numbers += [known.setdefault(word, len(known)) for word in split[row]]
        numbers.append(-1)
    words = np.array(numbers, dtype=np.int64)
    ends = np.flatnonzero(words < 0)
    words[ends] = len(known) + np.arange(len(ends))
    runs = find_runs(words, np.diff(ends, prepend=-1))
    starts = np.concatenate(([0], ends[:-1] + 1))
    own: dict[int, list] = {}
    for text, (start, length, period) in zip(np.searchsorted(ends, runs[:, 0]), runs.tolist()):
        own.setdefault(order[text], []).append((start - int(starts[text]), length, period))
    for row, text in enumerate(split):
        found = own.get(row, [])
        if found:
            edges = np.zeros(len(text) + 1, dtype=np.int64)
            for start, length, period in found:
                edges[start + period] += 1
                edges[start + length] -= 1
            text = [text[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        yield len(split[row]), found, b" ".join(text)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for low, high in blocks(offsets):
            counts, runs, left = zip(*_texts([data[offsets[row] : offsets[row + 1]].tobytes() for row in range(low, high)]))
            found = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), pa.array(counts, pa.int64()), pa.array(found, kind), pa.array(left, pa.binary()).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed"],
            )


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, its ``runs`` and the ``collapsed`` text.

    ``runs`` lists (start, length, period) in words from 0, in that order, with the smallest period.
    They have at least ``REPEATS`` periods and ``SHORTEST`` words, and may overlap. ``collapsed`` joins the
    words left by single spaces when every run keeps its first period only. Words are parted by ASCII
    white space. A null text is empty; rows are judged one by one, so repeated rows give repeated
    results, and an empty table an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_search, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
        .withColumnRenamed("id", id_col)
    )


def summarise(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The number of runs of each document, the one with the most periods (ties: first start, then period), and hashes."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"),
    )))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    text = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(text.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
