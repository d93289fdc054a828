"""Removal of boilerplate lines by a fixed-depth template tree.

The tree's first level is a line's number of words, the next ones its leading words; words with a
digit are variable from the start. Within a leaf a word stays part of the template at its position
only if enough documents have it there; all others become variable. Lines whose template recurs
across documents are dropped.

Copies of a document also share their lines, and those are content. So a template must recur in
documents that are otherwise different, and a group of copies counts as one document: each member
counts as one over the number of copies. That number is read off the document's rarest lines, since
lines of its own are as frequent as its copies, however many shared lines stand beside them. Copies
may be edited, so a line is as frequent as the most frequent of a few runs of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.session import Scratch

LEADING_WORDS = 3
VARIABLE = "<*>"
# A line must have so many words, and so large a part of them fixed, to be boilerplate.
MIN_WORDS = 4
MIN_FIXED = 0.6
# It must recur in so many different documents.
MIN_DOCS = 10
# A document's rarest lines, up to this part of its words, tell how many copies it has.
OWN_PART = 0.1
# Words in each of the runs by which an edited line is known again.
RUN = 5
# Parts of documents are added up as doubles.
ROUNDING = 1e-6
# Recurring leaves are sent to all tasks only up to this number (8 bytes each); beyond it the lines are shuffled.
BROADCAST_LEAVES = 1_000_000


def _masked(word: Column) -> Column:
    return F.when(word.rlike("[0-9]"), F.lit(VARIABLE)).otherwise(word)


def _lines(texts: DataFrame) -> DataFrame:
    """Rows (row_key, place, n_words, line, leaf, runs) of all lines; ``line`` and ``leaf`` are null for short ones."""
    each = texts.select("row_key", F.posexplode(F.split("text", "\n")).alias("place", "line")).filter(F.col("line") != "")
    words = each.select("row_key", "place", F.trim("line").alias("line"), F.split(F.trim("line"), r"\s+").alias("words"))
    size = F.size("words")
    leading = [_masked(F.get("words", F.lit(i))) for i in range(LEADING_WORDS)]
    # Two runs from either end: a word put in or left out moves only those behind it.
    starts = [F.lit(1), F.lit(1 + RUN), size - RUN + 1, size - 2 * RUN + 1]
    last = F.greatest(F.lit(1), size - RUN + 1)
    runs = [F.xxhash64(F.slice("words", F.greatest(F.lit(1), F.least(start, last)), RUN)) for start in starts]
    long = size >= MIN_WORDS
    return words.select(
        "row_key", "place", size.alias("n_words"), F.when(long, F.col("line")).alias("line"),
        F.when(long, F.xxhash64(size, *leading)).alias("leaf"), F.array_distinct(F.array(*runs)).alias("runs"),
    )


def _copies(lines: DataFrame) -> DataFrame:
    """Rows (row_key, copies): how many documents, itself included, are copies of each document."""
    runs = lines.select("row_key", "place", "n_words", F.explode("runs").alias("run"))
    shared = runs.groupBy("run").agg(F.count_distinct("row_key").alias("docs")).filter("docs > 1")
    met = runs.join(shared.hint("shuffle_hash"), "run", "left").select("row_key", "place", "n_words", F.coalesce("docs", F.lit(1)).alias("docs"))
    each = met.groupBy("row_key", "place").agg(F.max("docs").alias("docs"), F.first("n_words").alias("n_words"))
    held = each.groupBy("row_key").agg(
        F.sum("n_words").alias("total"), F.sort_array(F.collect_list(F.struct("docs", "n_words"))).alias("lines")
    )
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(1).cast("long").alias("copies"))
    enough = lambda seen: seen["words"] >= OWN_PART * F.col("total")
    rarest = F.aggregate("lines", start, lambda seen, line: F.when(enough(seen), seen).otherwise(
        F.struct((seen["words"] + line["n_words"]).alias("words"), line["docs"].alias("copies"))
    ))
    return held.select("row_key", rarest["copies"].alias("copies"))


def recurring_lines(texts: DataFrame, scratch: Scratch, min_docs: int = MIN_DOCS) -> DataFrame:
    """Rows (row_key, place) of the lines of ``texts`` whose template recurs across documents."""
    lines = scratch.store(_lines(texts), "all-lines")
    leaves = lines.filter("leaf is not null").groupBy("leaf").agg(F.count("*").alias("n")).filter(F.col("n") >= min_docs).select("leaf")
    leaves = scratch.store(leaves, "leaves")
    small = leaves.count() <= BROADCAST_LEAVES
    met = lines.join(F.broadcast(leaves) if small else leaves.hint("shuffle_hash"), "leaf").select(
        "row_key", "place", "leaf", F.transform(F.split("line", r"\s+"), _masked).alias("words")
    )
    met = met.withColumn("line", F.xxhash64("words")).join(_copies(lines).hint("shuffle_hash"), "row_key")
    met = scratch.store(met.withColumn("part", 1 / F.col("copies")).drop("copies"), "lines")
    scratch.drop("all-lines", "leaves")
    # One row per distinct line, with the number of different documents that have it.
    distinct = scratch.store(met.groupBy("leaf", "line").agg(F.sum("part").alias("different"), F.first("words").alias("words")), "distinct")
    enough = F.col("different") >= min_docs - ROUNDING
    words = distinct.select("leaf", "line", "different", F.posexplode("words").alias("at", "word"))
    fixed = words.groupBy("leaf", "at", "word").agg(F.sum("different").alias("different")).filter(enough).drop("different")
    kept = words.join(fixed.filter(F.col("word") != VARIABLE), ["leaf", "at", "word"])
    templates = kept.groupBy("leaf", "line").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("fixed"))
    known = distinct.join(templates, ["leaf", "line"]).filter(F.size("fixed") >= MIN_FIXED * F.size("words"))
    template = known.select("leaf", "line", F.xxhash64("leaf", "fixed").alias("template"))
    found = scratch.store(met.select("leaf", "line", "row_key", "place", "part").join(template, ["leaf", "line"]).drop("leaf", "line"), "found")
    scratch.drop("lines", "distinct")
    # A document with many lines of one template still is one document.
    once = found.groupBy("template", "row_key").agg(F.first("part").alias("part"))
    recurring = once.groupBy("template").agg(F.sum("part").alias("different")).filter(enough).select("template")
    return found.join(recurring, "template").select("row_key", "place")


def drop_recurring_lines(
    docs: DataFrame, scratch: Scratch, min_docs: int = MIN_DOCS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``, plus ``n_lines`` and ``n_dropped``.

    Every row stays. A document of nothing but such lines keeps them: they are its content. Null texts stay null, with no
    lines; an empty line is never dropped. Repeated rows count as copies. Columns of ``docs`` named
    ``n_lines`` or ``n_dropped`` are replaced. An empty table gives an empty result.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.filter(F.col(text_col).isNotNull()).select(key.alias("row_key"), F.col(text_col).alias("text"))
    found = recurring_lines(texts, scratch, min_docs)
    places = scratch.store(found.groupBy("row_key").agg(F.collect_set("place").alias("dropped")), "dropped")
    scratch.drop("found")
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    held = docs.select(F.struct(*names).alias("doc"), key.alias("row_key")).join(places.hint("shuffle_hash"), "row_key", "left")
    text = F.col("doc")[text_col]
    lines = F.split(text, "\n")
    rest = F.array_join(F.filter(lines, lambda line, place: ~F.array_contains("dropped", place)), "\n")
    cleaned = F.col("dropped").isNotNull() & rest.rlike(r"\S")
    left = F.when(cleaned, rest).otherwise(text)
    columns = [left.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in names]
    return held.select(
        *columns, F.when(text.isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(cleaned, F.size("dropped")).otherwise(0).alias("n_dropped"),
    )
