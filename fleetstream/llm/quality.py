"""A document quality classifier by co-training.

Two logistic classifiers see different sides of a document: the words of its text, and its page
metadata (source, language, length and layout figures). Each round, either labels the unlabelled
documents it is surest of for the other. Their calibrated views together score every document.

Models are fitted on bounded samples (``SAMPLE`` labelled and as many unlabelled documents), which
the driver holds as word numbers; scoring runs over all documents and whole texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.shingles import blocks, text_bytes, word_hashes

SAMPLE = 8000
WORD_BITS = 18
META_BITS = 10
ROUNDS = 3
# In each round a view labels this part of the unlabelled sample for the other, if it is so sure.
SHARE = 0.1
CONFIDENT = 0.95
MIN_CHI_SQUARE = 15.0
FEATURES = "words array<int>, meta array<int>"

# Letters only, so that punctuation does not make other words.
_LETTERS = np.array([b if b >= 128 or 65 <= b < 91 or 97 <= b < 123 else 32 for b in range(256)], dtype=np.uint8)


def _meta(source: str | None, lang: str | None, text: np.ndarray) -> np.ndarray:
    """Numbers of the document's metadata features: its source and language, and coarse layout figures."""
    n = max(1, len(text))
    letters, upper = np.count_nonzero(_LETTERS[text] != 32), np.count_nonzero((text >= 65) & (text < 91))
    spaces, lines = np.count_nonzero(text == 32), np.count_nonzero(text == 10)
    facts = (
        f"source {source}", f"lang {lang}", f"length {int(np.log2(n))}", f"symbols {int(20 * (n - letters - spaces - lines) / n)}",
        f"upper {int(20 * upper / n)}", f"lines {int(np.log2(1 + 1000 * lines / n))}", f"words {int(20 * spaces / n)}",
    )
    return np.array([zlib.crc32(f.encode()) % (1 << META_BITS) for f in facts], dtype=np.int32)


def _features(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word and metadata features of each row of (text, source, lang)."""
    data, offsets = text_bytes(batch.column("text"))
    source, lang = batch.column("source").to_pylist(), batch.column("lang").to_pylist()
    for low, high in blocks(offsets):
        block = data[offsets[low] : offsets[high]]
        hashes, counts = word_hashes(_LETTERS[block], offsets[low : high + 1] - offsets[low])
        words = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)
        for row in range(low, high):
            own = np.unique(words[counts[row - low] : counts[row - low + 1]])
            yield own, _meta(source[row], lang[row], data[offsets[row] : offsets[row + 1]])


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, meta = zip(*_features(batch)) if batch.num_rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(words, pa.list_(pa.int32())), pa.array(meta, pa.list_(pa.int32()))], ["label", "words", "meta"]
        )


class _Side:
    """One view of the sample: which features each document has, and a logistic model over them."""

    def __init__(self, rows: list[np.ndarray], size: int):
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.feature = np.concatenate(rows).astype(np.int64) if rows else np.zeros(0, np.int64)
        seen = np.bincount(self.feature, minlength=size)
        keep = seen[self.feature] >= 5  # rarer features say nothing about other documents
        self.row, self.feature = self.row[keep], self.feature[keep]
        self.n, self.size = len(rows), size
        self.weights, self.bias = np.zeros(size), 0.0

    def margins(self) -> np.ndarray:
        return np.bincount(self.row, self.weights[self.feature], minlength=self.n) + self.bias

    def fit(self, label: np.ndarray, weight: np.ndarray, steps: int = 200, ridge: float = 1e-5) -> None:
        """Minimise the weighted logistic loss with an adaptive step per feature.

        Only features whose share of good documents differs from the average beyond chance take part.
        """
        average = np.clip((weight * label).sum() / weight.sum(), 1e-6, 1 - 1e-6)
        total = np.bincount(self.feature, weight[self.row], minlength=self.size)
        good = np.bincount(self.feature, (weight * label)[self.row], minlength=self.size)
        telling = (good - total * average) ** 2 > MIN_CHI_SQUARE * total * average * (1 - average)
        used = (weight[self.row] > 0) & telling[self.feature]
        row, feature = self.row[used], self.feature[used]
        self.weights, self.bias = np.zeros(self.size), 0.0
        mean, square = np.zeros(self.size + 1), np.zeros(self.size + 1)
        for step in range(1, steps + 1):
            margin = np.bincount(row, self.weights[feature], minlength=self.n) + self.bias
            error = weight * (_probability(margin) - label) / weight.sum()
            slope = np.append(np.bincount(feature, error[row], minlength=self.size) + ridge * self.weights, error.sum())
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            self.weights -= move[:-1]
            self.bias -= move[-1]


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


@dataclass
class QualityModel:
    """Weights of both views, and of the combination of their margins."""

    words: np.ndarray
    meta: np.ndarray
    bias: tuple[float, float]
    combine: np.ndarray

    def score(self, words: np.ndarray, meta: np.ndarray) -> float:
        views = np.array([self.words[words].sum() + self.bias[0], self.meta[meta].sum() + self.bias[1], 1.0])
        return float(_probability(views @ self.combine))


def _combination(views: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Calibrated weights of the two margins and a constant, by Newton steps."""
    x, w = np.column_stack([views, np.ones(len(views))]), np.zeros(3)
    for _ in range(30):
        p = _probability(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3), x.T @ (p - label) + 1e-2 * w)
    return w


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> QualityModel:
    """Co-train on samples of ``docs``; ``labels`` has ``id_col`` and ``label`` (1 good, 0 bad).

    The samples are the rows with the smallest hash of their id. Rows with a null label count as
    unlabelled. A third of the labelled sample calibrates the views and is not trained on. Labels of
    one class only, or none, give a model that scores all documents alike.
    """
    labels = labels.filter("label is not null").select(id_col, F.col("label").cast("double").alias("label"))
    chosen = labels.orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE)
    free = docs.select(id_col).join(labels, id_col, "left_anti").orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE)
    picked = F.broadcast(chosen.unionByName(free.withColumn("label", F.lit(None).cast("double"))))
    sample = docs.select(id_col, "text", "source", "lang").join(picked, id_col).select("text", "source", "lang", "label")
    rows = sample.mapInArrow(_feature_rows, f"label double, {FEATURES}").toArrow()
    label = rows["label"].to_numpy(zero_copy_only=False).astype(float)
    order = np.lexsort((np.array([len(w) for w in rows["words"].to_pylist()]), np.isnan(label)))
    label, rows = label[order], rows.take(pa.array(order))
    sides = [
        _Side([np.array(r, np.int64) for r in rows[name].to_pylist()], 1 << bits) for name, bits in (("words", WORD_BITS), ("meta", META_BITS))
    ]
    known = ~np.isnan(label)
    held = known & (np.arange(len(label)) % 3 == 0)
    if len(set(label[known & ~held])) < 2 or len(set(label[held])) < 2:
        return QualityModel(np.zeros(1 << WORD_BITS), np.zeros(1 << META_BITS), (0.0, 0.0), np.zeros(3))
    given = [np.where(known & ~held, label, np.nan) for _ in sides]
    for round_ in range(ROUNDS + 1):
        for side, own in zip(sides, given):
            side.fit(np.nan_to_num(own), np.where(np.isnan(own), 0.0, np.where(known, 1.0, 0.3)))
        if round_ == ROUNDS:
            break
        for side, other in zip(sides, (1, 0)):
            sure = _probability(side.margins())
            open_ = np.flatnonzero(np.isnan(given[other]) & ~known)
            best = open_[np.argsort(-np.abs(sure[open_] - 0.5), kind="stable")][: int(SHARE * (~known).sum())]
            best = best[np.abs(sure[best] - 0.5) >= CONFIDENT - 0.5]
            given[other][best] = sure[best] > 0.5
    views = np.column_stack([side.margins()[held] for side in sides])
    return QualityModel(sides[0].weights, sides[1].weights, (sides[0].bias, sides[1].bias), _combination(views, label[held]))


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.5, id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``id_col``, ``score`` (0 to 1, the chance that it is good) and ``keep``.

    ``docs`` has ``text``, ``source`` and ``lang``, each of which may be null. A document without a
    word is scored by its metadata alone. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(*f) for f in _features(batch)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(scores >= threshold)], [id_col, "score", "keep"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text", "source", "lang").mapInArrow(run, f"{id_col} {kind}, score double, keep boolean")
