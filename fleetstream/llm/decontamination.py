"""Finding benchmark items inside documents.

Windows of a document as long as an item are fingerprinted by SimHash. Fingerprints within a
Hamming radius are found through a multi-index: of eight blocks of eight bits, one differs in at
most ``radius // 8`` bits, so the items' blocks are stored with all such variants and the windows'
blocks are looked up by equality. What is found is verified by the exact weighted similarity of
the shingles. Windows that share no shingle with an item have similarity 0 to it and are left out
before fingerprinting.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.session import Scratch

WIDTH = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 8, 8
RADIUS = 23
# Item shingles are sent to all tasks only up to this number of them (16 bytes each); beyond it both sides are shuffled.
BROADCAST_SHINGLES = 1_000_000


def _words(text: Column) -> Column:
    """Words in lower case, without empty ones at the ends."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " ")


def _shingles(words: Column) -> Column:
    """Hashes of all runs of ``WIDTH`` words (none if there are fewer words)."""
    starts = F.when(F.size(words) >= WIDTH, F.sequence(F.lit(0), F.size(words) - WIDTH)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WIDTH))))


def _simhash(shingles: Column) -> Column:
    """64 bits: each is the majority of that bit over the shingles' hashes."""
    half = F.size(shingles) / 2

    def bit(place: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, place).cast("int"))
        return F.when(ones > half, F.call_function("shiftleft", F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _block(fingerprint: Column, block: Column) -> Column:
    return F.call_function("shiftright", fingerprint, block * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1).cast("long"))


def _texts(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Rows (item, item_id, words): ``item`` is a key of the text, the same for all rows that have it."""
    words = benchmark.filter(F.col(text_col).isNotNull()).select(F.col(item_col).alias("item_id"), _words(F.col(text_col)).alias("words"))
    return words.select(F.xxhash64("words").alias("item"), "item_id", "words")


def _items(texts: DataFrame) -> DataFrame:
    each = texts.dropDuplicates(["item"])
    return each.select("item", F.size("words").alias("n_words"), _shingles(F.col("words")).alias("shingles")).filter(F.size("shingles") > 0)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, scratch: Scratch, similarity: float = SIMILARITY,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and item found in it: ``id_col``, ``item_col``, ``place`` and ``similarity``.

    ``place`` is the word (from 0) where the most similar window starts. ``similarity`` is the larger of
    two: the Jaccard similarity of the shingles, which other items cannot lower, and the same with
    weights, where a shingle that several item texts share weighs one over their number and a shingle
    foreign to the item as much as the item's mean. Null texts and documents of fewer than five words hold
    no item; items of fewer than five words are not searched for. Repeated rows of a document give
    one row, and rows without an id are reported under a null id.
    """
    texts = scratch.store(_texts(benchmark, item_col, item_text_col), "item-texts")
    items = scratch.store(_items(texts), "items")
    weights = items.select(F.explode(F.array_distinct("shingles")).alias("shingle")).groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    known = scratch.store(
        items.select("item", "n_words", F.posexplode("shingles").alias("offset", "shingle")).join(weights, "shingle"), "item-shingles"
    )
    wanted = known.select("shingle", "item", "n_words", "offset")
    if known.count() <= BROADCAST_SHINGLES:
        wanted = F.broadcast(wanted)
    words = docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    runs = words.filter(F.size("words") >= WIDTH).select("id", "words", F.posexplode("words").alias("place", "word"))
    shingle = F.xxhash64(*(F.get("words", F.col("place") + k) for k in range(WIDTH)))
    hits = runs.withColumn("shingle", shingle).join(wanted, "shingle")
    start = F.greatest(F.lit(0), F.col("place") - F.col("offset"))
    windows = hits.select("id", start.alias("place"), "n_words", F.slice("words", start + 1, F.col("n_words")).alias("window"))
    windows = scratch.store(
        windows.groupBy("id", "place", "n_words", F.xxhash64("window")).agg(F.first("window").alias("window"))
        .select("id", "place", _shingles(F.col("window")).alias("shingles"))
        .withColumn("fingerprint", _simhash(F.col("shingles"))),
        "windows",
    )
    pairs = _within_radius(windows, items.select("item", _simhash(F.col("shingles")).alias("item_fingerprint")))
    held = known.groupBy("item").agg(F.collect_set(F.struct("shingle", "weight")).alias("weighted"))
    shared = F.filter("weighted", lambda s: F.array_contains("shingles", s["shingle"]))
    total = lambda s: F.aggregate(s, F.lit(0.0), lambda n, x: n + x["weight"])
    foreign = F.size(F.array_distinct("shingles")) - F.size(shared)
    whole = total(F.col("weighted"))
    plain = F.size(shared) / (F.size("weighted") + foreign)
    weighted = total(shared) / (whole + foreign * whole / F.size("weighted"))
    measured = pairs.join(held, "item").withColumn("similarity", F.greatest(plain, weighted)).filter(F.col("similarity") >= similarity)
    best = measured.join(texts.select("item", "item_id").distinct(), "item").groupBy("id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("place")).alias("less"))).alias("best")
    )
    return best.select(F.col("id").alias(id_col), F.col("item_id").alias(item_col), (-F.col("best.less")).alias("place"), "best.similarity")


def _within_radius(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Windows and items whose fingerprints differ in at most ``RADIUS`` bits, each pair once."""
    flips = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]
    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    stored = (
        items.select("*", blocks).select("*", F.explode(F.array([F.lit(f).cast("long") for f in flips])).alias("flip"))
        .select("item", "item_fingerprint", "block", _block(F.col("item_fingerprint"), F.col("block")).bitwiseXOR(F.col("flip")).alias("bits"))
    )
    asked = windows.select("id", "place", "fingerprint", "shingles", blocks).withColumn("bits", _block(F.col("fingerprint"), F.col("block")))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    return asked.join(stored, ["block", "bits"]).filter(near).groupBy("id", "place", "item", "fingerprint").agg(F.first("shingles").alias("shingles"))
