"""Exact de-duplication against a stored index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is first reduced to one
row per digest, then anti-joined with the index, and what is new is appended. The join is a
sort-merge join that does not shuffle the index; its buckets are sorted as they are read, since each
batch adds a file of its own to them. Every entry names the batch that it came with, so a batch that is
added again, after a failure for example, gets the same answer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.session import Scratch

WHITE_SPACE = " \t\n\x0b\f\r"


def normal_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256))


class DigestIndex:
    """The digests seen so far, each with the id that stays, its text's length and its batch.

    Used in a ``with`` statement, it leaves no table name in the session's catalog; the stored index stays.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 64):
        """Open the index stored at ``path``, or start one. The bucket count is fixed when it is first written."""
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        where = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id {id_type}, keep_chars INT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{where}'"
        )

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *error) -> None:
        self.spark.sql(f"DROP TABLE {self.table}")  # its files lie outside the warehouse and are kept

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, scratch: Scratch, batch: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add ``docs`` and say which stay: one row per document with its digest's fate.

        Returns ``id_col``, ``digest``, ``keep_id``, ``group_size`` (rows of this batch with the
        digest) and ``kept``. Among equal texts of a batch the longest original stays, then the
        smallest id; a text that the index has from another batch stays with the id it has there. Repeated
        rows of the id that stays are all marked kept; null ids come after all others. ``batch`` names
        these documents: under a new name they count as further copies.
        """
        digests = scratch.store(
            docs.select(F.col(id_col).alias("id"), normal_digest(F.col(text_col)).alias("digest"),
                        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars")),
            "digests",
        )
        best = F.min(F.struct((-F.col("chars")).alias("less"), F.col("id").isNull().alias("without"), "id"))
        groups = digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
        groups = scratch.store(
            groups.select("digest", F.col("best.id").alias("keep_id"), (-F.col("best.less")).alias("keep_chars"), "group_size"), "groups"
        )
        known = self.rows().filter(F.col("batch") != batch).select("digest", F.col("keep_id").alias("known_id"), F.lit(True).alias("known"))
        fates = scratch.store(
            groups.join(known.hint("merge"), "digest", "left").select(
                "digest", F.when(F.col("known"), F.col("known_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                "group_size", F.coalesce("known", F.lit(False)).alias("known"),
            ),
            "fates",
        )
        fresh = groups.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        fresh = scratch.store(fresh.select("digest", "keep_id", "keep_chars", F.lit(batch).alias("batch")), "fresh")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)
        return digests.join(fates, "digest").select(
            F.col("id").alias(id_col), "digest", "keep_id", "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & ~F.col("known")).alias("kept"),
        )
