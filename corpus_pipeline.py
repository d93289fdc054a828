"""Preparing a corpus for training: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm import decontamination, jaccard_join, language_id, line_templates, packing
from fleetstream.session import Scratch
from fleetstream.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is uncertain: no letters, or hardly a difference between two languages."""
    dictionaries = language_id.train_dictionaries(docs)
    return language_id.identify_languages(docs, dictionaries).filter("lang_accepted").select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take recurring lines out of the texts; every document stays."""
    cleaned = line_templates.drop_recurring_lines(docs, Scratch(spark, "pipeline-lines"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each class of near-duplicates; ids may be repeated or null."""
    # Stored, since the row numbers would differ if they were made again.
    rows = Scratch(spark, "pipeline-rows").store(docs.withColumn("row_number", F.monotonically_increasing_id()), "rows")
    classes = jaccard_join.near_duplicate_classes(rows, id_col="row_number").select("row_number", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number")).alias("first")
    kept = rows.select("row_number", "doc_id").join(classes, "row_number").groupBy("component_id").agg(first)
    return rows.join(kept.select("first.row_number"), "row_number", "left_semi").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"), Scratch(spark, "pipeline-benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences; the tokenizer comes from the folder ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, Scratch(spark, "pipeline-packing"))


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near-duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs, scratch = read_table(spark, sf_dir, "documents"), Scratch(spark, "pipeline")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name)
    return docs
