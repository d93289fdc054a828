"""The corpus jobs over a folder of tables. Each returns one row per document unless it says otherwise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm import decontamination, digest_index, jaccard_join, language_id, line_templates, mixture, packing, quality, repeated_spans, sharding
from fleetstream.session import Scratch, scratch_table
from fleetstream.sources.tables import read_table


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    dictionaries = language_id.train_dictionaries(docs.filter(~language_id.held_out()))
    found = language_id.identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select(
        "doc_id", language_id.held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_margin", "lang_accepted"
    )


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's class of near-duplicates: 80 % of its five-word shingles shared, directly or through others."""
    return jaccard_join.near_duplicate_classes(read_table(spark, base, "documents"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for white space, by a new digest index."""
    scratch = Scratch(spark, "exact-duplicates")
    with digest_index.DigestIndex(spark, scratch_table(spark, "digest-index")) as index:
        found = index.add(read_table(spark, base, "documents"), scratch, "documents")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """A shard of 0 to 7 and a slot in it for every document, with near-equal bytes per shard."""
    dealt = sharding.shard_documents(read_table(spark, base, "documents"), Scratch(spark, "shards"), shards=8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    cut = repeated_spans.remove_repeated_spans(read_table(spark, base, "documents"), Scratch(spark, "repeated-spans"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The documents' tokens packed into sequences of 2048; the tokenizer comes from the folder ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, base, "documents"), tokenizer, Scratch(spark, "packing"))


def mixed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The documents' tokens packed into sequences of 4096 that hold every source in its share of the corpus."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = mixture.mix_documents(read_table(spark, base, "documents"), tokenizer, Scratch(spark, "mixture"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def boilerplate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the lines whose template recurs across documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs, Scratch(spark, "line-templates"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The documents that hold a benchmark item, one row per document and item."""
    docs, benchmark = read_table(spark, base, "documents"), read_table(spark, base, "benchmark")
    return decontamination.find_benchmark_items(docs, benchmark, Scratch(spark, "decontamination"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A score for every document and whether it stays: good ones are labelled of high quality and not toxic."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("label"))
    return quality.score_documents(docs, quality.train(docs, good))
