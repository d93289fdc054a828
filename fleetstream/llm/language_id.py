"""Language identification by compression.

For each language a dictionary of raw text is sampled from labelled documents. A text is
compressed with each dictionary; the language whose dictionary makes it smallest is chosen, and
a choice whose margin over the runner-up is narrow is marked as rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.llm.shingles import small_batches

UNKNOWN = "und"
# The training sample: at most so many documents per language, so many characters of each.
SAMPLE_DOCS = 300
SAMPLE_CHARS = 1000
MAX_LANGUAGES = 200
# Long texts are compressed in pieces, so the dictionary helps throughout and not just at the start.
PIECE_BYTES = 2048
LEVEL = 5
# Sizes are whole bytes, which is coarse for short texts: those are compressed at more levels and the sizes added.
SHORT_BYTES = 512
SHORT_LEVELS = (3, 9, 16)
TINY_BYTES = 64
MIN_MARGIN = 0.002
ADDED = ["lang_pred", "lang_score", "lang_margin", "lang_accepted"]

# ASCII letters in lower case; digits, punctuation and white space all become blanks.
_LETTERS = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or 97 <= b < 123 else 32 for b in range(256))


def _normal(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def train_dictionaries(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """One dictionary per language from a bounded sample of ``docs``.

    The sample is the ``SAMPLE_DOCS`` documents of each language with the smallest hash of their
    id, and ``SAMPLE_CHARS`` characters of each, so its size does not depend on the table's. Rows
    without a language or without letters are left out; more than ``MAX_LANGUAGES`` is an error.
    """
    labelled = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("order"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    rows = labelled.withColumn("rank", rank).filter(F.col("rank") <= SAMPLE_DOCS).limit(MAX_LANGUAGES * SAMPLE_DOCS + 1).collect()
    texts: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        texts.setdefault(row["lang"], []).append(_normal(row["text"]))
    if len(texts) > MAX_LANGUAGES or len(rows) > MAX_LANGUAGES * SAMPLE_DOCS:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in {lang_col}")
    return {lang: b" ".join(own) for lang, own in texts.items()}


def _classifier(dictionaries: dict[str, bytes], text_index: int, kept: list[int], min_margin: float, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = {lang: [_packer(text, level) for level in (LEVEL, *SHORT_LEVELS)] for lang, text in dictionaries.items()}
        for batch in small_batches(batches, text_index):
            found = [_choose(text, packers) for text in batch.column(text_index).to_pylist()]
            added = [
                pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                pa.array([f[2] for f in found], pa.float64()),
                pa.array([f[0] != UNKNOWN and f[2] >= min_margin for f in found], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *added], names)

    return run


def _packer(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False, write_dict_id=False)


def _choose(text: str | None, packers: dict) -> tuple[str, float, float]:
    if not text or not packers or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, 0.0
    raw = _normal(text)
    if len(raw) < TINY_BYTES:  # too short to be compressed at all; repeated, it is
        raw = (b" " + raw) * (1 + TINY_BYTES // (len(raw) + 1)) + b" "
    pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)] or [raw]
    levels = None if len(raw) < SHORT_BYTES else 1
    sizes = sorted((sum(len(p.compress(piece)) for p in own[:levels] for piece in pieces), lang) for lang, own in packers.items())
    best = sizes[0][0]
    if len(sizes) == 1:
        return sizes[0][1], 1.0, 1.0
    score = 1 / sum(math.exp(max(-700.0, (best - size) / 4)) for size, _ in sizes)
    return sizes[0][1], score, (sizes[1][0] - best) / sizes[1][0]


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score``, ``lang_margin`` and ``lang_accepted``.

    The whole text counts. A null text or one without a letter is ``und`` with score 0 and is not
    accepted; ties go to the language first in the alphabet, with margin 0. Columns of ``docs``
    with the names of the added ones are replaced.
    """
    names = [c for c in docs.columns if c not in ADDED]
    plain = docs.select(*names)
    schema = T.StructType(
        [*plain.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
         T.StructField("lang_margin", T.DoubleType()), T.StructField("lang_accepted", T.BooleanType())]
    )
    run = _classifier(dictionaries, names.index(text_col), list(range(len(names))), min_margin, names + ADDED)
    return plain.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))
