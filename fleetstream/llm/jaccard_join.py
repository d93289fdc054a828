"""Near-duplicate texts: an exact self-join on the Jaccard distance of word-shingle sets.

The Jaccard distance is a metric, so a document compared with a pivot bounds its distance to
everything else the pivot has seen. Over a whole corpus that alone separates nothing, since
unrelated texts are all at distance 1 from any pivot. The join therefore works in three steps:

1. **Who can have a partner at all.** A text within the threshold of another shares at least that
   part of its shingles with it. Texts with more than the allowed number of shingles that no
   other text has are settled as alone. Looking at the lower part of the hash range shows most of them.
2. **Regions.** The rest are placed in regions, one per rare shingle: of its shingles, rarest
   first, a text enters the regions of as many as guarantee that linked texts meet.
3. **Pivots.** In each region every text is compared with a pivot, the text whose shingles are the
   most common there. A pivot that has met its region retires from it, and what is linked to it is
   one class. Texts of different classes meet again under more pivots, but only if the triangle
   inequality and the signatures of both leave room for a link, and not in every region that they
   share. Regions that are one class, or have no pivot left, are done.

A signature has one bit for each part of the hash range: whether the number of shingles there is odd.
A bit in which two texts differ stands for at least one shingle that only one of them has, so a
pair with too many such bits cannot be linked.

No step collects a region in one task, and copies of one shingle set are compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.llm.components import connected_components
from fleetstream.llm.shingles import shingle_sets, small_batches
from fleetstream.session import Scratch


# Pivots that a region gets in each round; the last number holds for all later rounds.
PIVOTS = (1, 100, 1000)
# The signature's length in 64-bit words. Texts of up to about 2,000 shingles are told apart well.
SIGNATURE_WORDS = 16
# Of a text's earlier regions, those nearest to each of these hashes are remembered in every region.
LANDMARKS = tuple(np.random.default_rng(3).integers(1 << 63, size=6).tolist())
EARLIER = [f"earlier_{k}" for k in range(len(LANDMARKS))]


def _lower_part(n: float) -> int:
    """Up to which hash a text of ``n`` shingles is looked at first: less for longer texts."""
    return int(min(1.0, 0.26 + 20.0 / max(n, 1.0)) * ((1 << 63) - 1))


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _probes(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            sizes, sets, marks, tested, probes = [], [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                digest = _digest(s)
                sizes.append(len(s))
                sets.append(digest if len(s) else None)
                marks.append(int.from_bytes(digest[:8], "little", signed=True))
                tested.append(int(np.searchsorted(s, _lower_part(len(s)), side="right")))
                # A linked text may be shorter and looks further up, so this one shows more than it tests.
                probes.append(s[: np.searchsorted(s, _lower_part(len(s) * percent / 100), side="right")])
            ends = np.cumsum([0] + [len(p) for p in probes], dtype=np.int32)
            flat = np.concatenate(probes) if probes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(marks, pa.int64()),
                 pa.array(tested, pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["id", "n_shingles", "set_id", "mark", "tested", "probe"],
            )

    return run


def _signature(shingles: np.ndarray) -> np.ndarray:
    """For each part of the hash range, whether it holds an odd number of shingles; 64 parts to a word."""
    parts = SIGNATURE_WORDS * 64
    return np.packbits(np.bincount(shingles % parts, minlength=parts) & 1).view(np.int64)


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            sets = list(shingle_sets(batch.column(0), width))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(s) for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([_signature(s) for s in sets], pa.list_(pa.int64()))],
                ["set_id", "n", "shingles", "signature"],
            )

    return run


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            keys = np.frombuffer(batch.column(2)[row].as_py(), np.int64)
            take = pa.array(np.full(len(keys), row, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(take), batch.column(1).take(take), pa.array(keys)], ["node", "n", "key"])


def _intersections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common = [
            len(np.intersect1d(np.frombuffer(a.as_buffer(), np.int64), np.frombuffer(b.as_buffer(), np.int64), assume_unique=True))
            for a, b in zip(batch.column(3), batch.column(4))
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(common, pa.int64())], ["a", "b", "both", "common"])


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Two texts are linked when ``100 * |x & y| >= percent * |x | y|`` over their sets of
    ``width``-word shingles; ``component_id`` is the smallest id reachable by links. Words are runs
    of characters other than ASCII white space, A-Z lower-cased. A text with fewer words is one
    shingle; a null or wordless text has none and links with nothing. Texts with equal sets are
    linked. A row with a null id links with nothing and gets a null ``component_id``. Other columns
    are not read, and an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = scratch.store(
        texts.mapInArrow(
            _probes(width, percent), f"id {kind}, n_shingles long, set_id binary, mark long, tested int, probe array<long>"
        ),
        "rows",
    )
    sets = rows.filter("set_id is not null and id is not null")
    nodes = scratch.store(sets.groupBy("set_id").agg(F.min("id").alias("low")), "nodes")
    active = scratch.store(_with_possible_partner(sets, percent), "active")
    # The shingles looked at first take most of the room and have served their purpose.
    slim = scratch.store(rows.select("id", "n_shingles", "set_id"), "classed-rows")
    scratch.drop("rows")
    wanted = nodes.join(active, "set_id", "left_semi").select(F.col("low").alias("id")).distinct()
    own = texts.join(wanted.hint("shuffle_hash"), "id", "left_semi")
    own = own.select("text").mapInArrow(_sets(width), "set_id binary, n long, shingles binary, signature array<long>")
    own = own.join(active, "set_id", "left_semi").dropDuplicates(["set_id"]).withColumn("node", F.monotonically_increasing_id())
    own = scratch.store(own.select("node", "n", "shingles", "signature", "set_id"), "sets")
    scratch.drop("active")
    roots = _classes(own, scratch, percent).join(own.select("node", "set_id"), "node").select("set_id", "root")
    linked = nodes.join(roots, "set_id")
    lowest = linked.groupBy("root").agg(F.min("low").alias("root_low"))
    linked = linked.join(lowest, "root").select("set_id", "root_low")
    classes = nodes.join(linked, "set_id", "left").select("set_id", F.coalesce("root_low", "low").alias("component_id"))
    classes = scratch.store(classes, "classes")
    scratch.drop("sets", "nodes")
    out = slim.join(classes, "set_id", "left")
    return out.select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def _allowed_missing(n: Column, percent: int) -> Column:
    """How many of a text's ``n`` shingles a linked text may lack."""
    return n - F.ceil(n * percent / F.lit(100)).cast("long")


def _with_possible_partner(sets: DataFrame, percent: int) -> DataFrame:
    """The sets that can be linked with another, judged by the shingles looked at first."""
    shown = sets.select("id", "mark", "tested", F.posexplode("probe").alias("place", "key"))
    shared = shown.groupBy("key").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).filter("low != high").select("key").hint("shuffle_hash")
    met = shown.filter("place < tested").select("id", "key").join(shared, "key").groupBy("id").agg(F.count("*").alias("met"))
    judged = sets.select("id", "set_id", "n_shingles", "tested").join(met, "id", "left")
    missing = F.col("tested") - F.coalesce("met", F.lit(0))
    return judged.filter(missing <= _allowed_missing(F.col("n_shingles"), percent)).select("set_id").distinct()


def _regions(sets: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Rows (region, node, n, common): linked sets share a region; ``common`` is the mean frequency of a set's shingles."""
    postings = scratch.store(sets.select("node", "n", "shingles").mapInArrow(_postings, "node long, n long, key long"), "postings")
    frequency = postings.groupBy("key").agg(F.count("*").alias("df")).filter("df > 1").hint("shuffle_hash")
    ranked = (
        postings.join(frequency, "key").groupBy("node", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "key"))).alias("keys"), F.avg("df").alias("common"))
    )
    # Shingles that no other text has are the rarest and use up places of the guarantee.
    places = _allowed_missing(F.col("n"), percent) + 1 - (F.col("n") - F.size("keys"))
    entered = scratch.store(
        ranked.filter(places > 0)
        .select("node", "n", "common", F.explode(F.slice("keys", F.lit(1), places.cast("int"))).alias("k"))
        .select(F.col("k.key").alias("region"), "node", "n", "common"),
        "entered",
    )
    scratch.drop("postings")
    # Many rare shingles belong to exactly the same texts; one region of each such kind is enough.
    member = F.xxhash64("node")
    kinds = entered.groupBy("region").agg(
        F.count("*").alias("m"), F.sum(F.shiftright(member, 24)).alias("s"), F.bit_xor(member).alias("x")
    )
    chosen = kinds.filter("m > 1").groupBy("m", "s", "x").agg(F.min("region").alias("region")).select("region")
    return entered.join(chosen, "region")


def _with_earlier(regions: DataFrame) -> DataFrame:
    """Adds to each row which of the set's regions before this one is nearest to each landmark."""
    before = Window.partitionBy("node").orderBy("region").rowsBetween(Window.unboundedPreceding, -1)
    return regions.withColumns({c: F.min(F.col("region").bitwiseXOR(F.lit(mark))).over(before) for c, mark in zip(EARLIER, LANDMARKS)})


def _met_earlier() -> Column:
    """Whether a set and a pivot are known to share an earlier region. This is never so in the first that they share."""
    same = [F.coalesce(F.col(c) == F.col(f"pivot_{c}"), F.lit(False)) for c in EARLIER]
    return reduce(Column.__or__, same)


def _classes(sets: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """The class (``node``, ``root``) of every set."""
    gap = 1 - percent / 100 + 1e-9
    words = [f"signature_{k}" for k in range(SIGNATURE_WORDS)]
    signatures = sets.select("node", *(F.col("signature")[k].alias(word) for k, word in enumerate(words)))
    regions = _with_earlier(_regions(sets, scratch, percent)).join(signatures, "node")
    regions = scratch.store(regions.withColumns({"class": F.col("node"), "far": F.lit(None).cast("double")}), "regions-0")
    scratch.drop("entered")
    classes = sets.select("node", F.col("node").alias("root"))
    for step, pivots in enumerate(chain(PIVOTS, repeat(PIVOTS[-1])), start=1):
        if regions.isEmpty():
            return classes
        # The limit of a rank is applied before the shuffle, so a large region sends few rows.
        order = Window.partitionBy("region").orderBy(F.col("common").desc(), "node")
        heads = scratch.store(
            regions.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= pivots)
            .select("region", *(F.col(c).alias(f"pivot_{c}") for c in ("node", "n", "common", "class", "far", *EARLIER, *words))),
            f"pivots-{step}",
        )
        room = (
            (F.col("class") != F.col("pivot_class"))
            & (F.least("n", "pivot_n") * 100 >= F.greatest("n", "pivot_n") * percent)
            & F.coalesce(F.abs(F.col("far") - F.col("pivot_far")) <= gap, F.lit(True))
        )
        if step > 1:  # the first pivot measures its whole region
            differing = sum(F.bit_count(F.col(word).bitwiseXOR(F.col(f"pivot_{word}"))) for word in words)
            # Of two linked sets with ``both`` members in all, at most this part of them is in one set only.
            room &= differing * (100 + percent) <= (F.col("n") + F.col("pivot_n")) * (100 - percent)
            room &= ~_met_earlier()
        pairs = (
            regions.join(heads, "region").filter(room)
            .groupBy(F.least("node", "pivot_node").alias("a"), F.greatest("node", "pivot_node").alias("b"))
            .agg(F.first(F.col("n") + F.col("pivot_n")).alias("both"))
        )
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("shingles_a"))
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("shingles_b"))
        met = pairs.join(left, "a").join(right, "b").select("a", "b", "both", "shingles_a", "shingles_b")
        found = scratch.store(met.mapInArrow(_intersections, "a long, b long, both long, common long"), f"found-{step}")
        near = found.filter(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("a", "b")
        classes = _merged(classes, near, scratch, step)
        if step == 1:
            regions = _measured(regions, heads, found)
        # A pivot's own links are all found, so it leaves; a region of one class has nothing left to find.
        last = heads.groupBy("region").agg(F.max(F.struct((-F.col("pivot_common")).alias("less"), F.col("pivot_node").alias("node"))).alias("last"))
        rest = (
            regions.drop("class").join(classes.withColumnRenamed("root", "class"), "node").join(last, "region")
            .filter(F.struct((-F.col("common")).alias("less"), "node") > F.col("last")).drop("last")
        )
        met_classes = regions.select("region", "node").join(classes, "node").groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high"))
        open_ = met_classes.filter("low != high").select("region")
        regions = scratch.store(rest.join(open_, "region", "left_semi"), f"regions-{step}")
        scratch.drop(f"regions-{step - 1}", f"pivots-{step}", f"found-{step}", f"links-{step}")


def _merged(classes: DataFrame, near: DataFrame, scratch: Scratch, step: int) -> DataFrame:
    """``classes`` after joining those that the links ``near`` connect."""
    root_of = {end: classes.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab"}
    links = near.join(root_of["a"], "a").join(root_of["b"], "b").filter("root_a != root_b")
    links = scratch.store(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), f"links-{step}")
    if links.isEmpty():
        return classes
    moved = connected_components(links, scratch, f"classes-{step}").select(F.col("node").alias("root"), F.col("root").alias("new"))
    return scratch.store(classes.join(moved, "root", "left").select("node", F.coalesce("new", "root").alias("root")), f"roots-{step}")


def _measured(regions: DataFrame, heads: DataFrame, found: DataFrame) -> DataFrame:
    """Each member's distance to the first pivot of its region, where it was compared with it."""
    distance = 1 - F.col("common") / (F.col("both") - F.col("common"))
    measured = found.select("a", "b", distance.alias("distance"))
    return (
        regions.join(heads.select("region", "pivot_node"), "region")
        .withColumns({"a": F.least("node", "pivot_node"), "b": F.greatest("node", "pivot_node")})
        .join(measured, ["a", "b"], "left")
        .select(*(F.col("distance").alias("far") if c == "far" else c for c in regions.columns))
    )
